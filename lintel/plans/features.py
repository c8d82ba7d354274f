"""Queries that scale, encode and assemble features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lintel import listings, schemas
from lintel.features import target_encoding
from lintel.features.categories import COLUMN_INDEX
from lintel.features.indicators import sparse_indicators
from lintel.features.preprocessing import Preprocessor
from lintel.features.roles import infer_column_roles
from lintel.features.scaling import Standardizer, standardize_out_of_fold
from lintel.features.stage import Stage, load_stage, save_stage
from lintel.features.target_encoding import TargetEncoder, encoded_column_name
from lintel.functions.values import collection_literal
from lintel.jobs import churn, pricing
from lintel.listings import FLAT_ID, PRICE, STRICT_RULES
from lintel.operators.cleaning import clean
from lintel.operators.metrics import compute_regression_metrics, roc_auc_of_counts
from lintel.operators.ordering import RangeBoundaries
from lintel.operators.splits import (
    FOLD_COL,
    assign_contiguous_folds,
    assign_stratified_folds,
)
from lintel.plans.common import read_comparable_listings
from lintel.plans.splits import FOLDS
from lintel.sources.inputs import read_table
from lintel.subscribers import (
    KEY,
    MULTI_CATEGORY_COLUMNS,
    TARGET,
    build_churn_preprocessor,
    get_labelled_subscribers,
)
from lintel.workspace import materialize, run_concurrently, create_scratch_dir

FLAT_MEASURES = ("floor", "kitchen_area", "living_area", "rooms", "total_area")
ONE_HOT_COLUMNS = (
    "contract_type",
    "paperless",
    "payment_method",
    "line_type",
    "family_plan",
)


def standardize_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each update's measures with a scaler fitted on the flats table."""
    scaler = _save_and_reload(
        spark, Standardizer(FLAT_MEASURES).fit(read_table(spark, data_dir, "flats"))
    )
    updates_df = read_table(spark, data_dir, "flat_updates").select(
        "update_id", *FLAT_MEASURES
    )
    return scaler.transform(updates_df.distinct())


def one_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode subscribers, returning one row per subscriber and nonzero feature."""
    return sparse_indicators(
        read_table(spark, data_dir, "users_churn"), KEY, ONE_HOT_COLUMNS
    )


def target_encode_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled subscribers' categories as the smoothed churn rate of earlier subscribers."""
    subscribers_df = _read_labelled_subscribers(spark, data_dir).select(
        KEY, TARGET, *MULTI_CATEGORY_COLUMNS
    )
    encoded_df = target_encoding.add_ordered_encodings(
        subscribers_df, MULTI_CATEGORY_COLUMNS, TARGET, KEY
    )
    return encoded_df.select(KEY, *map(encoded_column_name, MULTI_CATEGORY_COLUMNS))


def target_encode_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flat's building as the smoothed mean price of that building's earlier listings."""
    flats_df = read_table(spark, data_dir, "flats").filter(listings.has_valid_price())
    return target_encoding.add_ordered_encodings(
        flats_df, ["building_id"], PRICE, "id"
    ).select(
        "id",
        "building_id",
        col("building_id_earlier").alias("n_earlier"),
        col("building_id_code").alias("building_code"),
    )


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode new subscribers' categories using the saved training statistics."""
    encoder = TargetEncoder(MULTI_CATEGORY_COLUMNS, TARGET, KEY).fit(
        _read_labelled_subscribers(spark, data_dir)
    )
    new_subscribers_df = read_table(spark, data_dir, "new_users").select(
        KEY, *MULTI_CATEGORY_COLUMNS
    )
    return (
        _save_and_reload(spark, encoder)
        .transform(new_subscribers_df)
        .drop(*MULTI_CATEGORY_COLUMNS)
    )


def price_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price model's training features, standardizing all but the binary flags."""
    train_df = _read_labelled_listings(spark, data_dir)
    preprocessor = Preprocessor.for_roles(
        "scaled", pricing.price_roles(train_df), PRICE, KEY
    ).fit(train_df)
    wide_df = preprocessor.to_wide(
        preprocessor.transform_training(train_df), KEY, PRICE
    )
    return wide_df.select(
        KEY, PRICE, *schemas.drop_fields(schemas.SNAPSHOT, PRICE).names
    )


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn model's training features, with one row per subscriber and feature."""
    train_df = _read_labelled_subscribers(spark, data_dir)
    preprocessor = build_churn_preprocessor(train_df).fit(train_df)
    return preprocessor.to_long(preprocessor.transform_training(train_df), KEY)


def churn_features_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the new subscribers that the saved preprocessor can encode."""
    scratch_dir = create_scratch_dir(spark)
    train_df = _read_labelled_subscribers(spark, data_dir)
    save_stage(
        spark,
        build_churn_preprocessor(train_df).fit(train_df),
        f"{scratch_dir}/features",
    )
    new_subscribers_df = read_table(spark, data_dir, "new_users")
    return churn.prepare_new_subscribers(
        spark,
        f"{scratch_dir}/features",
        new_subscribers_df,
        f"{scratch_dir}/quarantine",
    )


def encode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-hot encoding, target encoding and scaling to strictly cleaned listings."""
    cleaned = clean(
        read_comparable_listings(spark, data_dir), FLAT_ID, STRICT_RULES["mid"]
    )
    clean_df = cleaned.survivors()
    roles, ranges = run_concurrently(
        spark,
        lambda: infer_column_roles(
            clean_df, ["boolean", "integer"], exclude=[FLAT_ID, PRICE]
        ),
        lambda: RangeBoundaries.of(cleaned.groups, FLAT_ID),
    )
    preprocessor = Preprocessor.for_roles("indicated", roles, PRICE, FLAT_ID).fit(
        clean_df
    )
    return preprocessor.to_long(
        preprocessor.transform_training(clean_df, ranges), FLAT_ID
    ).drop("feature_pos")


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two target encodings and two scaled areas per training row, fitted out of fold."""
    categorical_cols = ("build_type", "build_year")
    area_cols = ("total_area", "kitchen_area")
    folds_df = _read_listings_with_folds(spark, data_dir, *categorical_cols, *area_cols)

    def add_target_encodings() -> DataFrame:
        prior = target_encoding.compute_out_of_fold_prior(folds_df, PRICE, FOLDS)
        return target_encoding.add_out_of_fold_encodings(
            folds_df, categorical_cols, PRICE, prior
        )

    encoded_df, scaled_areas = run_concurrently(
        spark,
        add_target_encodings,
        lambda: standardize_out_of_fold(folds_df, area_cols, FOLDS),
    )
    return encoded_df.withColumns(scaled_areas).select(
        KEY, FOLD_COL, *map(encoded_column_name, categorical_cols), *scaled_areas
    )


def cross_validate_price_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold metrics for two baselines: mean price and mean price by room count."""
    folds_df = _read_listings_with_folds(spark, data_dir, "rooms")
    mean_price = target_encoding.compute_out_of_fold_prior(folds_df, PRICE, FOLDS)
    predictions_df = target_encoding.add_out_of_fold_encodings(
        folds_df, ["rooms"], PRICE, mean_price
    ).select(
        FOLD_COL,
        PRICE,
        mean_price.alias("mean"),
        col(encoded_column_name("rooms")).alias("rooms"),
    )
    long_df = predictions_df.unpivot(
        [FOLD_COL, PRICE], ["mean", "rooms"], "baseline", "predicted"
    )
    return compute_regression_metrics(
        long_df, PRICE, "predicted", ["baseline", FOLD_COL]
    )


def cross_validate_churn_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold ROC AUC using each categorical column's target encoding as the only predictor.

    Rows in the same category and fold share a score, so the aggregates suffice without a row-level join.
    """
    subscribers_df = _read_labelled_subscribers(spark, data_dir).select(
        KEY, TARGET, *MULTI_CATEGORY_COLUMNS
    )
    folds_df = materialize(assign_stratified_folds(subscribers_df, KEY, TARGET, FOLDS))
    prior, totals_df = run_concurrently(
        spark,
        lambda: target_encoding.compute_out_of_fold_prior(folds_df, TARGET, FOLDS),
        lambda: materialize(
            target_encoding.compute_out_of_fold_totals(
                folds_df, MULTI_CATEGORY_COLUMNS, TARGET
            )
        ),
    )
    n_positive = col("own_total").cast("bigint")
    counts_df = totals_df.select(
        collection_literal(MULTI_CATEGORY_COLUMNS, "array<string>")[
            col(COLUMN_INDEX)
        ].alias("column_name"),
        FOLD_COL,
        target_encoding.inference_encoding(prior).alias("score"),
        n_positive.alias("n_positive"),
        (col("own_n") - n_positive).alias("n_negative"),
    )
    n_rows = (col("n_positive") + col("n_negative")).alias("n_rows")
    auc_df = roc_auc_of_counts(counts_df, ["column_name", FOLD_COL])
    return auc_df.select("column_name", FOLD_COL, n_rows, "roc_auc")


def _read_labelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_subscribers(read_table(spark, data_dir, "users_churn"))


def _read_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.with_label(read_table(spark, data_dir, "past_listings"))


def _read_listings_with_folds(
    spark: SparkSession, data_dir: str, *feature_cols: str
) -> DataFrame:
    listings_df = _read_labelled_listings(spark, data_dir).select(
        KEY, PRICE, *feature_cols
    )
    return materialize(assign_contiguous_folds(listings_df, KEY, FOLDS).drop("row_pos"))


def _save_and_reload(spark: SparkSession, stage: Stage) -> Stage:
    location = create_scratch_dir(spark)
    save_stage(spark, stage, location)
    return load_stage(spark, location)
