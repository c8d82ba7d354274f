from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from lintel.operators import splits
from tests.support import collect_sorted_tuples, values


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds_df = splits.assign_contiguous_folds(spark.range(0, 120, 10), "id", 5)
    assert values(folds_df, "fold") == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_fewer_rows_than_folds(spark):
    assert values(splits.assign_contiguous_folds(spark.range(2), "id", 5), "fold") == [
        0,
        1,
    ]


def test_stratified_folds_balance_remainders_across_classes(frame):
    df = frame("id int, label string", list(enumerate("z" * 7 + "a" * 8)))
    folds = values(splits.assign_stratified_folds(df, "id", "label", 5), "fold")
    assert folds == [0, 0, 1, 1, 2, 3, 4] + [0, 1, 2, 2, 3, 3, 4, 4]


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=5))
def test_holdout_sizes_are_proportional_to_class_sizes(sizes):
    holdout_sizes = splits.compute_holdout_sizes(dict(enumerate(sizes)), 0.25)
    total = sum(sizes)
    holdout_total = sum(holdout_sizes.values())
    assert holdout_total == -(-total // 4)
    assert all(
        abs(holdout_sizes[label] * total - holdout_total * n) < total
        for label, n in enumerate(sizes)
    )


def test_training_allocation_tie_favors_first_class():
    assert splits.compute_holdout_sizes({0: 2, 1: 2}, 0.25) == {0: 0, 1: 1}


def test_stratified_holdout_depends_only_on_seed(spark):
    df = spark.range(4001).withColumn("label", (col("id") % 4 == 0).cast("int"))

    def collect_holdout(source_df, seed):
        split_df = splits.assign_stratified_holdout(source_df, "id", "label", seed=seed)
        return collect_sorted_tuples(split_df.filter("in_holdout"), "id", "label")

    holdout_rows = collect_holdout(df, 1)
    assert Counter(label for _, label in holdout_rows) == {0: 751, 1: 250}
    assert 0.4 < sum(key < 2000 for key, _ in holdout_rows) / len(holdout_rows) < 0.6
    assert holdout_rows == collect_holdout(df.orderBy(desc("id")).repartition(3), 1)
    assert holdout_rows != collect_holdout(df, 2)


def test_latest_rows_are_assigned_to_holdout(spark):
    split_df = splits.assign_latest_holdout(spark.range(14), "id")
    assert values(split_df, "in_holdout") == [False] * 12 + [True] * 2


def test_class_weights_balance_classes(frame):
    df = frame("label int", [(0,)] * 7 + [(1,)] * 3)
    weight = splits.compute_class_weight(
        "label", splits.count_rows_by_class(df, "label")
    )
    assert collect_sorted_tuples(df.select("label", weight).distinct()) == [
        (0, 1),
        (1, 7 / 3),
    ]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="not a class label"):
        splits.count_rows_by_class(spark.range(5000), "id")


def test_max_classes_is_configurable(spark):
    df = spark.range(12).selectExpr("id", "id % 3 AS y")
    with pytest.raises(ValueError, match="more than 2 values"):
        splits.assign_stratified_holdout(df, "id", "y", max_classes=2)
