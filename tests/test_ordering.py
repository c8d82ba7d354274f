import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from lintel.operators.ordering import (
    RANGE_COL,
    RangeBoundaries,
    add_row_numbers,
    add_sorted_row_numbers,
    add_running_totals,
)
from lintel.operators.skew import HotKeys
from tests.support import get_physical_plan, collect_sorted_tuples, values


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    ids = [*range(-300, 300, 2), *range(2**62, 2**62 + 300), -(2**63), 2**63 - 1]
    rng.shuffle(ids)
    return [
        (
            row_id,
            rng.choice(["a", "a", "b", None]),
            rng.randint(0, 99),
            rng.randint(1, 9),
        )
        for row_id in ids
    ]


@pytest.fixture(scope="module")
def rows(frame, records):
    return frame("id bigint, few string, many int, amount int", records)


def compute_expected_by_brute_force(records, key_index):
    group_totals = Counter()
    running_totals = Counter()
    expected = []
    for record in records:
        group_totals[record[key_index]] += record[3]
    for record in sorted(records):
        expected.append(
            (
                record[0],
                running_totals[record[key_index]],
                group_totals[record[key_index]],
            )
        )
        running_totals[record[key_index]] += record[3]
    return expected


def totals(df, groupings, **options):
    amount = col("amount")
    return add_running_totals(
        df,
        ["id"],
        groupings,
        before={"sum": amount},
        overall={"all": amount},
        **options,
    )


@pytest.mark.parametrize(
    "ranges",
    [None, RangeBoundaries([0.0]), RangeBoundaries([-1e30, -7.5, 10.0, 2.0**62])],
)
def test_running_totals_are_independent_of_range_boundaries(rows, records, ranges):
    result_df = totals(rows, {"x": ["few"], "y": ["many"]}, ranges=ranges)
    expected = [
        (*x_totals, *y_totals[1:])
        for x_totals, y_totals in zip(
            compute_expected_by_brute_force(records, 1),
            compute_expected_by_brute_force(records, 2),
        )
    ]
    assert (
        collect_sorted_tuples(result_df, "id", "x.sum", "x.all", "y.sum", "y.all")
        == expected
    )


def test_splitting_only_hot_keys_preserves_running_totals(rows, records):
    key_hash = rows.filter(col("few") == "a").select(xxhash64("few")).first()[0]
    result_df = totals(rows, {"x": ["few"]}, hot=HotKeys(["few"], {key_hash: 4}))
    assert collect_sorted_tuples(
        result_df, "id", "x.sum", "x.all"
    ) == compute_expected_by_brute_force(records, 1)


def test_additional_groupings_do_not_add_shuffles(rows):
    one_grouping_plan, two_groupings_plan = (
        get_physical_plan(totals(rows, groupings, ranges=RangeBoundaries([0.0])))
        for groupings in ({"x": ["few"]}, {"x": ["few"], "y": ["many"]})
    )
    assert one_grouping_plan.count("Exchange") == two_groupings_plan.count("Exchange")
    assert "SinglePartition" not in two_groupings_plan


def test_rows_are_numbered_without_gaps(rows, records):
    numbered = add_row_numbers(rows, "id", "n", start=10)
    assert numbered.count == len(records)
    assert values(numbered.rows, "n") == list(range(10, 10 + len(records)))
    assert "SinglePartition" not in get_physical_plan(numbered.rows)


def test_row_numbering_handles_empty_input(rows):
    numbered = add_row_numbers(rows.limit(0), "id", "n")
    assert (numbered.count, numbered.rows.collect()) == (0, [])


def test_strings_are_numbered_in_code_point_order(frame):
    words = ["b", "", "B", "\U0001f3e0", "～", *map(str, range(200))]
    numbered_df = add_sorted_row_numbers(
        frame("word string", [(word,) for word in words]), [col("word")], "n"
    )
    assert collect_sorted_tuples(numbered_df, "n", "word") == list(
        enumerate(sorted(words))
    )


def test_ranges_are_balanced_despite_large_id_gaps(spark):
    ids_df = spark.range(100_000).select(
        (col("id") + (col("id") % 10 == 0).cast("long") * 2**50).alias("id")
    )
    range_sizes_df = (
        RangeBoundaries.of(ids_df, "id").assign(ids_df, "id").groupBy(RANGE_COL).count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] < 5000


def test_rows_sorted_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr("lintel.operators.ordering.ROWS_PER_RANGE", 50)
    monkeypatch.setattr("lintel.operators.ordering.SORTED_ROWS_PER_TASK", 500)
    df = spark.range(6000).selectExpr(
        "id", "id % 2 AS few", "id % 50 AS many", "1 AS amount"
    )
    groupings = {"x": ["few"], "y": ["many"]}
    result_df = totals(df, groupings, ranges=RangeBoundaries.of(df, "id", wanted=2))
    baseline_df = totals(df, groupings, ranges=RangeBoundaries([0.0]))
    assert get_physical_plan(result_df).count("Exchange") == get_physical_plan(
        baseline_df
    ).count("Exchange")
    actual = collect_sorted_tuples(
        result_df.select("id", "x.sum", "y.sum", spark_partition_id())
    )
    assert [row[:3] for row in actual] == [(n, n // 2, n // 50) for n in range(6000)]
    assert max(Counter(row[3] for row in actual).values()) < 400


def test_hot_key_totals_are_correct_across_multiple_tasks(rows, records, monkeypatch):
    monkeypatch.setattr("lintel.operators.ordering.SORTED_ROWS_PER_TASK", 50)
    result_df = totals(
        rows, {"x": ["few"]}, hot=HotKeys.of(rows.filter("few = 'a'"), ["few"])
    )
    assert collect_sorted_tuples(
        result_df, "id", "x.sum", "x.all"
    ) == compute_expected_by_brute_force(records, 1)
