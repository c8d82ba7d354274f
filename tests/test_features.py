import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit, sqrt, when

from lintel.features import target_encoding
from lintel.features.indicators import IndicatorEncoder, sparse_indicators
from lintel.features.preprocessing import Preprocessor
from lintel.features.roles import infer_column_roles
from lintel.features.scaling import Standardizer
from lintel.features.stage import load_stage, save_stage
from lintel.features.target_encoding import TargetEncoder
from tests.support import collect_sorted_tuples, values

NAN = float("nan")


def test_standardizer_uses_population_stddev(frame):
    df = frame("id int, x double", list(enumerate([1.0, 2.0, 3.0, 4.0, None, NAN])))
    scaled = values(Standardizer(["x"]).fit(df).transform(df), "x")
    assert scaled == pytest.approx(
        [-1.341641, -0.447214, 0.447214, 1.341641, None, None], abs=1e-6
    )


def test_constant_column_scales_to_exactly_zero(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", lit(0.1))
    assert set(values(Standardizer(["x"]).fit(df).transform(df), "x")) == {0.0}


def test_standardizer_fitted_on_all_nulls_returns_null(frame):
    scaler = Standardizer(["x"]).fit(frame("x int", [(None,)]))
    assert collect_sorted_tuples(scaler.transform(frame("x int", [(5,)]))) == [(None,)]


def test_first_level_is_dropped_only_for_binary_columns(frame):
    df = frame(
        "id int, c string, n int, b boolean",
        [(1, "No", 10, True), (2, "Yes", 9, False), (3, "No", 10, None)],
    )
    encoded_df = IndicatorEncoder(["c", "n", "b"]).fit(df).transform(df)
    assert encoded_df.columns == ["id", "c_Yes", "n_10", "b_false", "b_true", "b_null"]
    assert collect_sorted_tuples(encoded_df) == [
        (1, 0, 1, 0, 1, 0),
        (2, 1, 0, 1, 0, 0),
        (3, 0, 1, 0, 0, 1),
    ]


@pytest.mark.parametrize("level", ["yes", None])
def test_unseen_level_raises_or_encodes_as_zeros(frame, level):
    train_df = frame("c string", [("No",), ("Yes",)])
    unseen_df = frame("c string", [(level,)])
    assert collect_sorted_tuples(
        IndicatorEncoder(["c"], unseen="zeros").fit(train_df).transform(unseen_df)
    ) == [(0,)]
    with pytest.raises(PySparkException, match="not seen in training"):
        IndicatorEncoder(["c"]).fit(train_df).transform(unseen_df).collect()


def test_sparse_indicators_support_high_cardinality(spark):
    df = spark.range(3000).select(
        "id", (col("id") % 2).alias("two"), (2999 - col("id")).alias("many")
    )
    with pytest.raises(ValueError, match="sparse_indicators"):
        IndicatorEncoder(["many"]).fit(df)
    expected = [(n, 0, "two_1") for n in range(1, 3000, 2)]
    expected += [(n, 3000 - n, f"many_{2999 - n}") for n in range(3000)]
    assert collect_sorted_tuples(
        sparse_indicators(df, "id", ["two", "many"])
    ) == sorted(expected)


@pytest.fixture
def labelled(frame):
    return frame(
        "id int, c string, y int",
        [(4, "a", 40), (2, "a", 20), (3, "b", 30), (1, "a", 10)],
    )


def test_ordered_target_encoding_uses_only_preceding_labels(labelled):
    encoded_df = (
        TargetEncoder(["c"], "y", "id").fit(labelled).transform_training(labelled)
    )
    assert values(encoded_df, "c_code") == pytest.approx([25, 17.5, 25, 55 / 3])


def test_rare_and_unseen_categories_fall_back_to_prior(frame, labelled):
    test_df = frame("id int, c string", list(enumerate(["a", "b", "z", None])))
    assert values(
        TargetEncoder(["c"], "y", "id").fit(labelled).transform(test_df), "c_code"
    ) == [
        23.75,
        25,
        25,
        25,
    ]


def test_out_of_fold_encodings_match_refit_without_target_leakage(spark):
    df = spark.range(60).select(
        "id", (col("id") % 3).cast("int").alias("fold"), (col("id") % 7).alias("c")
    )
    df = df.withColumn("y", sqrt("id"))
    is_first_fold = col("fold") == 0

    def encode_first_fold(source_df):
        prior = target_encoding.compute_out_of_fold_prior(source_df, "y", 3)
        return values(
            target_encoding.add_out_of_fold_encodings(
                source_df, ["c"], "y", prior
            ).filter(is_first_fold),
            "c_code",
        )

    refitted_df = (
        TargetEncoder(["c"], "y", "id")
        .fit(df.filter(~is_first_fold))
        .transform(df.filter(is_first_fold))
    )
    expected = pytest.approx(values(refitted_df, "c_code"), rel=1e-12)
    assert encode_first_fold(df) == expected
    assert (
        encode_first_fold(
            df.withColumn("y", when(is_first_fold, 1e18).otherwise(col("y")))
        )
        == expected
    )


@pytest.fixture
def table(frame):
    records = [
        (1, 1.0, 1, 3, 0, "a", 10),
        (2, 3.0, 2, 7, 0, "b", 20),
        (3, None, 3, None, 0, "c", 60),
    ]
    return frame(
        "id int, area double, rooms int, flag int, same int, note string, y int",
        records,
    )


def test_roles_are_inferred_from_type_and_cardinality(table):
    roles = infer_column_roles(table, ["integer"], exclude=["id", "y"])
    assert (roles.binary, roles.categorical) == (["flag"], ["rooms", "same"])
    assert (roles.numeric, roles.dropped) == (["area"], ["note"])


@pytest.mark.parametrize(
    ("recipe", "names", "second_row"),
    [
        ("scaled", ["flag", "rooms", "same", "area"], [7, 0, 0, 1]),
        ("encoded", ["rooms", "same", "area"], [30, 20, 1]),
        (
            "indicated",
            ["flag_3", "flag_7", "flag_null", "rooms", "same", "area"],
            [0, 1, 0, 30, 20, 1],
        ),
    ],
)
def test_feature_group_order_is_preserved_after_reload(
    spark, table, folder, recipe, names, second_row
):
    roles = infer_column_roles(table, ["integer"], exclude=["id", "y"])
    save_stage(
        spark, Preprocessor.for_roles(recipe, roles, "y", "id").fit(table), folder
    )
    reloaded_model = load_stage(spark, folder)
    assert reloaded_model.feature_names() == names
    assert values(reloaded_model.transform_training(table), "features")[1] == second_row


def test_using_label_as_feature_raises(table):
    with pytest.raises(ValueError, match="label"):
        Preprocessor("y", "id", scaled=["area", "y"]).fit(table)


def test_stages_save_and_load_in_spark_ml_pipeline(labelled, folder):
    stages = [TargetEncoder(["c"], "y", "id"), Standardizer(["c_code"])]
    fitted_model = Pipeline(stages=stages).fit(labelled)
    fitted_model.save(f"{folder}/model")
    reloaded_model = PipelineModel.load(f"{folder}/model")
    assert collect_sorted_tuples(
        reloaded_model.transform(labelled)
    ) == collect_sorted_tuples(fitted_model.transform(labelled))


def test_max_levels_is_configurable_and_enforced_per_column(spark):
    df = spark.range(12).selectExpr("id % 3 AS a", "id % 4 AS b")
    assert len(IndicatorEncoder(["a", "b"], max_levels=4).fit(df).indicators()) == 7
    with pytest.raises(ValueError, match=r"\['b'\] exceed 3 levels"):
        IndicatorEncoder(["a", "b"], max_levels=3).fit(df)
