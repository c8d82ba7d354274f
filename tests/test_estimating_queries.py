"""Test queries with no SQL equivalent against error bounds or a brute-force reference."""

import numpy as np
import pandas as pd
import pytest

from lintel.plans import cleaning, common_sql, profiling, scores, scores_sql, splits
from lintel.plans.common_sql import MEASURES
from tests.support import (
    get_quantile_bounds,
    assert_within_rank_error,
    get_data_dir,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["plain", "awkward"])
def tables(request, spark, spark_without_broadcasts, awkward_dir):
    if request.param == "plain":
        return spark, get_data_dir("sf0.01")
    return spark_without_broadcasts, awkward_dir


@pytest.fixture
def select(tables):
    return lambda relation: run_sql(f"SELECT * FROM {relation}", tables[1]).to_pandas()


def test_iterative_iqr_filter_matches_pandas_reference(tables, select):
    remaining = (
        select(common_sql.LISTINGS).set_index("flat_id")[list(MEASURES)].astype(float)
    )
    expected = dict.fromkeys(remaining.index)
    for iteration in range(1, len(remaining) + 1):
        measures = remaining.dropna(axis="columns", how="all")
        q1 = measures.quantile(0.25)
        q3 = measures.quantile(0.75)
        within_fences = measures.ge(q1 - 1.5 * (q3 - q1)) & measures.le(
            q3 + 1.5 * (q3 - q1)
        )
        is_inlier = within_fences.all(axis="columns")
        if is_inlier.all():
            break
        expected.update(dict.fromkeys(remaining.index[~is_inlier], iteration))
        remaining = remaining[is_inlier]
    assert iteration > 2
    assert collect_sorted_tuples(cleaning.iqr_until_stable(*tables)) == sorted(
        expected.items()
    )


def test_approx_quartiles_are_within_rank_error(tables, select):
    listings = select(common_sql.LISTINGS)
    actual = profiling.approx_iqr_fences(*tables).collect()
    assert [row.column_name for row in actual] == list(MEASURES)
    for row in actual:
        samples = listings[row.column_name].dropna().to_numpy()
        assert row.n == len(samples)
        if not row.n:
            assert set(row[2:]) == {None}
            continue
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert_within_rank_error(estimate, samples, p)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.low_fence, row.high_fence) == (row.q1 - margin, row.q3 + margin)


def test_approx_cleaning_differs_only_near_fences(tables, select):
    candidates = select(common_sql.build_price_filter_sql("live")).set_index("flat_id")
    must_retain = may_retain = pd.Series(True, candidates.index)
    for _, samples in (
        candidates[list(MEASURES)].dropna(axis="columns", how="all").items()
    ):
        (q1_low, q1_high), (q3_low, q3_high) = (
            get_quantile_bounds(samples.dropna(), p) for p in (0.25, 0.75)
        )
        min_margin = 1.5 * (q3_low - q1_high)
        max_margin = 1.5 * (q3_high - q1_low)
        must_retain = must_retain & samples.between(
            q1_high - min_margin, q3_low + min_margin
        )
        may_retain = may_retain & samples.between(
            q1_low - max_margin, q3_high + max_margin
        )
    retained_ids = [
        row.flat_id for row in cleaning.approx_clean_listings(*tables).collect()
    ]
    assert len(retained_ids) == len(set(retained_ids))
    assert (
        set(must_retain.index[must_retain])
        <= set(retained_ids)
        <= set(may_retain.index[may_retain])
    )


def test_approx_distinct_counts_are_within_tolerance(tables):
    sources = {"flats": common_sql.FLATS, "users_churn": common_sql.SUBSCRIBERS}
    actual = profiling.approx_distinct_counts(*tables).collect()
    assert len(actual) == 24
    for table, column, n_values, estimate, is_binary in actual:
        counts_sql = f"SELECT count({column}) AS n, count(DISTINCT {column}) AS d FROM {sources[table]}"
        n, n_distinct = run_sql(counts_sql, tables[1]).to_pylist()[0].values()
        assert (n_values, is_binary) == (n, n_distinct == 2)
        assert abs(estimate - n_distinct) <= 0.03 * n_distinct


def test_approx_roc_auc_is_within_tolerance(tables, select):
    expected = select(f"({scores_sql.POOLED_ROC_AUC})").sort_values(
        "model_name", ignore_index=True
    )
    actual = (
        scores.approx_roc_auc(*tables)
        .toPandas()
        .sort_values("model_name", ignore_index=True)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=0.001)


def test_stratified_split_preserves_class_proportions(tables, select):
    split = splits.stratified_split(*tables).toPandas()
    assert sorted(split.id) == sorted(select(common_sql.LABELLED_SUBSCRIBERS).id)
    assert split.in_holdout.sum() == np.ceil(len(split) / 4)
    for _, stratum in split.groupby("target"):
        assert set(stratum.class_holdout_size) == {stratum.in_holdout.sum()}
        assert (
            abs(stratum.in_holdout.sum() - len(stratum) * split.in_holdout.mean()) < 1
        )
