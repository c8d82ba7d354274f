import random

import pytest
from pyspark.sql.functions import col, lit

from lintel.operators import metrics
from tests.support import collect_sorted_tuples

NAN = float("nan")


def test_regression_metrics(frame):
    records = [(100, 110.0), (200, 190.0), (300, 330.0), (None, 1.0), (1, NAN)]
    (actual,) = collect_sorted_tuples(
        metrics.compute_regression_metrics(
            frame("y bigint, p double", records), "y", "p"
        )
    )
    assert actual == pytest.approx((3, 0.945, -1100 / 3, -0.25 / 3))


def test_r2_is_one_or_zero_for_constant_label(spark):
    df = spark.range(0, 999, numPartitions=7).select(
        (col("id") % 2).alias("off"), lit(0.1).alias("y")
    )
    metrics_df = metrics.compute_regression_metrics(
        df.withColumn("p", col("y") + col("off")), "y", "p", ["off"]
    )
    assert collect_sorted_tuples(metrics_df, "off", "r2") == [(0, 1), (1, 0)]


def test_mape_uses_epsilon_denominator_for_zero_label(frame):
    metrics_df = metrics.compute_regression_metrics(
        frame("y bigint, p double", [(0, 1.0)]), "y", "p"
    )
    assert metrics_df.first().neg_mape == -(2**52)


def test_classification_metrics(frame):
    records = [
        (1, 0.9),
        (1, 0.4),
        (0, 0.6),
        (0, 0.4),
        (0, 0.1),
        (2, 0.9),
        (None, 0.9),
        (1, NAN),
    ]
    df = frame("y int, s double", records)
    assert collect_sorted_tuples(
        metrics.compute_classification_metrics(df, "y", "s")
    ) == [(1, 1, 1, 2, 0.5, pytest.approx(7 / 12))]
    assert collect_sorted_tuples(metrics.roc_auc(df, "y", "s")) == [(2, 3, 0.75)]


def test_auc_is_null_for_single_class(frame):
    df = frame("y int, s double", [(0, 0.5), (0, 0.1)])
    assert collect_sorted_tuples(
        metrics.compute_classification_metrics(df, "y", "s")
    ) == [(0, 0, 0, 2, 0, None)]
    assert collect_sorted_tuples(metrics.roc_auc(df, "y", "s")) == [(0, 2, None)]


def test_means_are_rounded_half_to_even(frame):
    fold_metrics_df = frame("a double, b double", [(0.0, 0.25), (0.25, 0.5)])
    assert collect_sorted_tuples(
        metrics.average_fold_metrics(fold_metrics_df, {"x": "a", "y": "b"}, places=2)
    ) == [(2, 0.12, 0.38)]


@pytest.mark.parametrize(
    ("method", "error"), [(metrics.roc_auc, 1e-12), (metrics.estimate_roc_auc, 0.001)]
)
def test_auc_matches_brute_force_pairwise_comparison(frame, method, error):
    rng = random.Random(2)
    score_transforms = {
        "smooth": lambda x: x,
        "tied": lambda x: round(x),
        "crowded": lambda x: 0.5 + x * 1e-12,
        None: lambda x: -x,
    }
    labels = [rng.randint(0, 1) for _ in range(300)]
    records = [
        (name, y, float(transform(rng.gauss(y))))
        for name, transform in score_transforms.items()
        for y in labels
    ]
    actual = collect_sorted_tuples(
        method(frame("model string, y int, s double", records), "y", "s", ["model"])
    )
    assert len(actual) == len(score_transforms)
    for model, _, _, auc in actual:
        pos_scores, neg_scores = (
            [s for name, y, s in records if (name, y) == (model, label)]
            for label in (1, 0)
        )
        u_statistic = sum(
            (p > n) + (p == n) / 2 for p in pos_scores for n in neg_scores
        )
        assert auc == pytest.approx(
            u_statistic / len(pos_scores) / len(neg_scores), abs=error
        )


def test_auc_estimate_handles_clustered_scores_without_exact_ranking(
    spark, monkeypatch
):
    score_expr = "CASE id WHEN 0 THEN 0.50001D WHEN 1 THEN 0.5D + 1e-9 ELSE 0.5D + id * 1e-16 END AS s"
    df = spark.range(2000).selectExpr("int(id % 7 * id > 2500) AS y", score_expr)
    exact = metrics.roc_auc(df, "y", "s").first().roc_auc
    monkeypatch.delattr(metrics, "roc_auc_of_counts")
    estimate = (
        metrics.estimate_roc_auc(df, "y", "s", [], tolerance=0.01).first().roc_auc
    )
    assert exact > 0.7 and estimate == pytest.approx(exact, abs=0.01)


def test_pair_counts_may_exceed_64_bits(frame):
    counts_df = frame(
        "score double, n_positive bigint, n_negative bigint",
        [(0.1, 0, 10**12), (0.9, 10**12, 10**12)],
    )
    assert metrics.roc_auc_of_counts(counts_df).first().roc_auc == pytest.approx(0.75)
