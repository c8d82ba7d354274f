import math
import re
import threading
from dataclasses import asdict, dataclass, replace

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import avg, col, desc

from lintel.features.preprocessing import Preprocessor
from lintel.features.stage import Stage, load_stage, save_stage
from lintel.models.boosting import (
    FAST_BOOSTING_PARAMS,
    BoostedClassifier,
    BoostedRegressor,
    BoostingParams,
)
from tests.support import get_physical_plan, collect_sorted_tuples, values

NAN = float("nan")
FAST_BOOSTING = BoostingParams(rounds=3, depth=2)


@pytest.fixture(scope="module")
def flats(spark):
    area = (col("id") * 7919 % 10_007 / 100).alias("area")
    return (
        spark.range(12_000)
        .select("id", area)
        .withColumn("price", 5e6 + 1e5 * col("area"))
    )


@pytest.fixture(scope="module")
def regressor():
    return BoostedRegressor(Preprocessor("price", "id", scaled=["area"]), FAST_BOOSTING)


@pytest.fixture(scope="module")
def model(regressor, flats):
    return regressor.fit(flats)


def test_save_and_load_preserves_predictions(spark, model, flats, folder):
    save_stage(spark, model, folder)
    loaded_model = load_stage(spark, folder)
    assert collect_sorted_tuples(
        loaded_model.transform(flats)
    ) == collect_sorted_tuples(model.transform(flats))
    assert loaded_model.template.boosting.rounds == FAST_BOOSTING.rounds
    assert loaded_model.template.boosting.tasks == spark.sparkContext.defaultParallelism


def test_early_boosting_rounds_are_independent_of_total_rounds(regressor, model, flats):
    assert (
        len(
            {
                BoostingParams(rounds).tree_options()["stepSize"]
                for rounds in (1, 20, 51, 1000)
            }
        )
        == 1
    )
    assert asdict(FAST_BOOSTING_PARAMS) == asdict(
        BoostingParams(rounds=20, depth=6, bins=255)
    )
    six_round_model = BoostedRegressor(
        regressor.preprocessor, replace(FAST_BOOSTING, rounds=6)
    ).fit(flats)
    assert six_round_model.rmse_by_round(flats)[:3] == pytest.approx(
        model.rmse_by_round(flats)
    )


@pytest.mark.parametrize("step", ["passed", "scaled"])
def test_trees_distinguish_null_from_non_null_values(spark, step):
    df = spark.range(400).selectExpr(
        "id", "nullif(id % 4, 3) - 1 AS x", "id % 4 * 100 AS y"
    )
    fitted = BoostedRegressor(
        Preprocessor("y", "id", **{step: ["x"]}), BoostingParams(1, 3)
    ).fit(df)
    predictions = values(fitted.transform(df), "predicted")
    assert predictions == pytest.approx([0, 100, 200, 300] * 100, abs=1e-6)


def test_fit_is_independent_of_partitioning(regressor, model, flats):
    refitted = regressor.fit(flats.repartition(5).sortWithinPartitions(desc("area")))
    expected = values(model.transform(flats), "predicted")
    np.testing.assert_allclose(
        values(refitted.transform(flats), "predicted"), expected, rtol=1e-9
    )


def test_predictions_are_finite_for_missing_and_extreme_features(frame, model):
    df = frame("id int, area double", list(enumerate([None, NAN, math.inf, -1e300])))
    assert all(
        math.isfinite(price) for price in values(model.transform(df), "predicted")
    )


def test_missing_feature_column_raises(model, flats):
    with pytest.raises(ValueError, match="area"):
        model.transform(flats.drop("area"))


def test_mae_loss_reduces_error_on_large_labels(regressor, flats):
    boosting = BoostingParams(rounds=4, depth=1)
    fitted = BoostedRegressor(regressor.preprocessor, boosting, "MAE").fit(flats)
    rmse_curve = fitted.rmse_by_round(flats)
    assert rmse_curve[-1] < 0.9 * rmse_curve[0]


def test_class_balancing_raises_minority_class_score_above_threshold(spark):
    group = col("id") % 2
    label = ((group == 1) & (col("id") % 10 < 4)).cast("int")
    df = spark.range(1000).select("id", group.alias("group"), label.alias("y"))
    preprocessor = Preprocessor("y", "id", passed=["group"])
    for balanced, expected in ((True, [(0, 0), (1, 1)]), (False, [(0, 0), (1, 0)])):
        predictions_df = (
            BoostedClassifier(preprocessor, FAST_BOOSTING, balanced)
            .fit(df)
            .transform(df)
        )
        assert (
            collect_sorted_tuples(
                predictions_df.select("group", "predicted").distinct()
            )
            == expected
        )


def test_classifier_is_saved_with_encoders(spark, folder):
    df = spark.range(600).selectExpr(
        "id",
        "string(id % 7) AS office",
        "if(id % 2 = 0, 'Yes', 'No') AS plan",
        "int(id % 7 < 2 OR id % 10 = 0) AS y",
    )
    preprocessor = Preprocessor("y", "id", indicated=["plan"], encoded=["office"])
    fitted = BoostedClassifier(preprocessor, FAST_BOOSTING).fit(df)
    save_stage(spark, fitted, folder)
    new_df = df.drop("y").replace({"3": "unseen", "No": "Maybe"})
    predictions = collect_sorted_tuples(load_stage(spark, folder).transform(new_df))
    assert len(predictions) == 600 and predictions == collect_sorted_tuples(
        fitted.transform(new_df)
    )


@dataclass(eq=False)
class MeanRegressor(Stage, Estimator):
    def _fit(self, df):
        mean = df.agg(avg("y")).first()[0]
        return SQLTransformer(statement=f"SELECT *, {mean}D AS predicted FROM __THIS__")


@pytest.fixture
def folded(frame):
    return frame(
        "id int, fold int, y int", [(1, 0, 1), (2, 0, 3), (3, 1, 5), (4, 2, 7)]
    )


def test_constant_features_are_excluded_from_tree_inputs(spark, folder):
    df = spark.range(400).selectExpr(
        "id",
        "7 AS same",
        "id % 2 AS whole",
        "nullif(id % 4, 3) AS gappy",
        "id % 4 * 100 AS y",
    )
    preprocessor = Preprocessor("y", "id", scaled=["same", "whole", "gappy"])
    save_stage(
        spark, BoostedRegressor(preprocessor, BoostingParams(1, 3)).fit(df), folder
    )
    fitted = load_stage(spark, folder)
    assert (fitted.trees.numFeatures, fitted.slots) == (3, [1, 2, 5])
    predictions = values(fitted.transform(df), "predicted")
    assert predictions == pytest.approx([0, 100, 200, 300] * 100, abs=1e-6)


def test_predicts_mean_when_all_features_are_constant(spark):
    df = spark.range(20).selectExpr("id", "7 AS same", "id % 2 * 10 AS y")
    fitted = BoostedRegressor(
        Preprocessor("y", "id", scaled=["same"]), BoostingParams(1, 1)
    ).fit(df)
    assert values(fitted.transform(df), "predicted") == pytest.approx([5] * 20)


def test_task_count_scales_with_row_count_unless_configured(
    spark, regressor, flats, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("lintel.models.boosting._ROWS_PER_TASK", 5000 // cores)
    for configured_tasks, expected in ((None, 3 * cores), (2, 2)):
        fitted = replace(
            regressor, boosting=BoostingParams(1, 1, tasks=configured_tasks)
        ).fit(flats)
        assert fitted.template.boosting.tasks == expected


def test_feature_vectors_are_built_without_higher_order_functions(model, flats):
    predictions_df = model.transform(flats)
    assert "lambdafunction" not in get_physical_plan(predictions_df)
    assert predictions_df.columns == [*flats.columns, "predicted"]


def test_tree_inputs_skip_intermediate_features_column(spark):
    df = spark.range(40).selectExpr(
        "id", "id % 2 AS a", "nullif(id % 4, 3) AS b", "id % 4 AS y"
    )
    fitted = BoostedRegressor(
        Preprocessor("y", "id", scaled=["a", "b"]), BoostingParams(1, 2)
    ).fit(df)
    assert "features#" not in get_physical_plan(fitted.transform(df))
    for transform in (
        fitted.features.transform_new,
        fitted.features.transform_training,
    ):
        expected = [
            (key, *features)
            for key, features in collect_sorted_tuples(transform(df), "id", "features")
        ]
        assert (
            collect_sorted_tuples(
                transform(df, into=["first", "second"]), "id", "first", "second"
            )
            == expected
        )
