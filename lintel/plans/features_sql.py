"""DuckDB reference queries for ``lintel.plans.features``."""

from __future__ import annotations

from lintel.plans.common_sql import (
    AREAS,
    BUILDING_DOUBLES,
    FLATS,
    LABELLED_SUBSCRIBERS,
    NEW_SUBSCRIBERS,
    PAST_LISTINGS,
    REGRESSION_METRICS,
    STRATIFIED_FOLDS,
    UPDATES,
    build_cleaning_sql,
    union_all,
)
from lintel.plans.scores_sql import build_rank_sum_auc_sql
from lintel.schemas import SNAPSHOT

_TARGET_ENCODED_COLUMNS = ("contract_type", "payment_method", "sales_office")
_ONE_HOT_COLUMNS = (
    "contract_type",
    "paperless",
    "payment_method",
    "line_type",
    "family_plan",
)
_STRING_COLUMNS = (
    "contract_type",
    "paperless",
    "payment_method",
    "line_type",
    "sales_office",
    "family_plan",
)
_CHARGE_COLUMNS = ("monthly_charges", "total_charges")
_FLAT_MEASURES = ("floor", "kitchen_area", "living_area", "rooms", "total_area")
_LISTING_CATEGORIES = (
    "floor",
    "is_apartment",
    "rooms",
    "build_year",
    "building_type_int",
    "flats_count",
    "floors_total",
    "has_elevator",
)

_PRECEDING_WINDOW = "ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_OUT_OF_FOLD_WINDOW = "ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"

_LABELLED_LISTINGS = f"(SELECT * FROM {PAST_LISTINGS} WHERE price IS NOT NULL)"
_LISTINGS_WITH_FOLDS = f"(SELECT *, (ntile(5) OVER (ORDER BY id) - 1)::INT AS fold FROM {_LABELLED_LISTINGS})"


def _scaled(name: str, window: str = "") -> str:
    stddev = f"coalesce(nullif(stddev_pop({name}) OVER ({window}), 0), 1)"
    return f"({name} - avg({name}) OVER ({window})) / {stddev}"


def _build_ordered_encoding_sql(name: str, label_col: str) -> str:
    over_preceding = f"OVER (PARTITION BY {name} {_PRECEDING_WINDOW})"
    label_sum = f"coalesce(sum({label_col}) {over_preceding}, 0)"
    return f"({label_sum} + avg({label_col}) OVER ()) / (count(*) {over_preceding} + 1)"


def _build_out_of_fold_encoding_sql(name: str, label_col: str) -> str:
    over_other_folds = f"OVER (PARTITION BY {name} {_OUT_OF_FOLD_WINDOW})"
    prior = f"avg({label_col}) OVER ({_OUT_OF_FOLD_WINDOW})"
    smoothed_mean = f"(sum({label_col}) {over_other_folds} + {prior}) / (count(*) {over_other_folds} + 1)"
    return f"if(count(*) {over_other_folds} >= 2, {smoothed_mean}, {prior})"


def _build_indexed_unpivot_sql(
    relation: str, value_cols: tuple[str, ...], data_type: str, id_cols: str = "id"
) -> str:
    values = ", ".join(f"{name}::{data_type}" for name in value_cols)
    return f"""(
        SELECT {id_cols}, unnest(range({len(value_cols)})) AS slot, unnest({list(value_cols)}) AS name,
               unnest([{values}]) AS value
        FROM {relation}
    )"""


def _build_features_sql(
    train_relation: str,
    categorical_cols: tuple[str, ...],
    double_cols: tuple[str, ...],
    level_order: str,
    inference_relation: str = "",
) -> str:
    """Build SQL for one-hot, target-encoded and scaled features.

    Fits on ``train_relation``, which must have ``id`` and ``label`` columns. Transforms
    ``inference_relation`` if given, otherwise the training rows.
    """
    if inference_relation:
        encodings_sql = """
            SELECT id, c.slot, c.name,
                   if(n >= 2, (total + (FROM prior)) / (n + 1), (FROM prior)) AS x
            FROM cells c LEFT JOIN (
                SELECT slot, value, count(*) AS n, sum(label) AS total FROM seen GROUP BY ALL
            ) t ON c.slot = t.slot AND c.value IS NOT DISTINCT FROM t.value
        """
    else:
        encodings_sql = f"SELECT id, slot, name, {_build_ordered_encoding_sql('slot, value', 'label')} AS x FROM seen"
    return f"""
    WITH training AS (SELECT * FROM {train_relation}),
    prior AS (SELECT avg(label) FROM training),
    seen AS {_build_indexed_unpivot_sql("training", categorical_cols, "VARCHAR", "id, label")},
    cells AS {_build_indexed_unpivot_sql(inference_relation or "training", categorical_cols, "VARCHAR")},
    levels AS (
        SELECT *, row_number() OVER (PARTITION BY slot ORDER BY {level_order} NULLS LAST) AS place,
               count(*) OVER (PARTITION BY slot) AS size
        FROM (SELECT DISTINCT slot, value FROM seen)
        QUALIFY count(value) OVER (PARTITION BY slot) = 2
    ), unseen AS (
        SELECT id FROM cells c
        ANTI JOIN levels l ON c.slot = l.slot AND c.value IS NOT DISTINCT FROM l.value
        WHERE slot IN (SELECT slot FROM levels)
    ), scales AS (
        SELECT slot, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
        FROM {_build_indexed_unpivot_sql("training", double_cols, "DOUBLE")} GROUP BY slot
    ), features AS (
        SELECT id, [0, slot, place] AS sort_key, name || '_' || coalesce(l.value, 'null') AS name,
               (c.value IS NOT DISTINCT FROM l.value)::DOUBLE AS x
        FROM cells c JOIN levels l USING (slot) WHERE size = 3 OR place = 2
        UNION ALL
        SELECT id, [1, slot], name, x FROM ({encodings_sql}) WHERE slot NOT IN (SELECT slot FROM levels)
        UNION ALL
        SELECT id, [2, slot], name, (value - mean) / deviation
        FROM {_build_indexed_unpivot_sql(inference_relation or "training", double_cols, "DOUBLE")} JOIN scales USING (slot)
    )
    SELECT id, (dense_rank() OVER (ORDER BY sort_key) - 1)::INT AS feature_pos,
           name AS feature_name, x AS feature_value
    FROM features WHERE id NOT IN (FROM unseen)
    """


def _build_flat_scaling_sql(name: str) -> str:
    stddev = f"(SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM {FLATS})"
    return f"({name} - (SELECT avg({name}) FROM {FLATS})) / {stddev} AS {name}"


def _build_encoding_join_sql(name: str) -> str:
    return f"""
    LEFT JOIN (
        SELECT {name} AS value, (sum(target) + (FROM prior)) / (count(*) + 1) AS code
        FROM {LABELLED_SUBSCRIBERS} GROUP BY {name} HAVING count(*) >= 2
    ) by_{name} ON by_{name}.value IS NOT DISTINCT FROM {name}
    """


def _build_price_feature_sql(name: str, data_type: str) -> str:
    if data_type == "double":
        return f"{_scaled(name)} AS {name}"
    is_binary = f"(SELECT count(DISTINCT {name}) = 2 FROM {_LABELLED_LISTINGS})"
    return f"if({is_binary}, {name}::DOUBLE, {_scaled(name)}) AS {name}"


_PRICE_FEATURE_EXPRS = [
    _build_price_feature_sql(field.name, field.dataType.simpleString())
    for field in SNAPSHOT
    if field.name != "price"
]

SCALED_UPDATES = f"""
SELECT update_id, {", ".join(map(_build_flat_scaling_sql, _FLAT_MEASURES))} FROM {UPDATES}
"""

SUBSCRIBER_ONE_HOT_FEATURES = f"""
WITH cells AS {_build_indexed_unpivot_sql("users_churn", _ONE_HOT_COLUMNS, "VARCHAR")},
kept AS (
    SELECT * FROM (SELECT DISTINCT slot, name, value FROM cells)
    QUALIFY count(*) OVER (PARTITION BY slot) <> 2
         OR row_number() OVER (PARTITION BY slot ORDER BY value NULLS LAST) = 2
), features AS (
    SELECT *, (row_number() OVER (ORDER BY slot, value NULLS LAST) - 1)::INT AS feature_pos
    FROM kept
)
SELECT id, feature_pos, f.name || '_' || coalesce(f.value, 'null') AS feature_name
FROM cells c JOIN features f ON c.slot = f.slot AND c.value IS NOT DISTINCT FROM f.value
"""

ORDERED_SUBSCRIBER_ENCODINGS = f"""
SELECT id, {", ".join(f"{_build_ordered_encoding_sql(name, 'target')} AS {name}_code" for name in _TARGET_ENCODED_COLUMNS)}
FROM {LABELLED_SUBSCRIBERS}
"""

ORDERED_BUILDING_ENCODINGS = f"""
SELECT id, building_id, count(*) OVER (PARTITION BY building_id {_PRECEDING_WINDOW}) AS n_earlier,
       {_build_ordered_encoding_sql("building_id", "price")} AS building_code
FROM flats WHERE price > 99999
"""

NEW_SUBSCRIBER_ENCODINGS = f"""
WITH prior AS (SELECT avg(target) FROM {LABELLED_SUBSCRIBERS})
SELECT id,
       {", ".join(f"coalesce(by_{name}.code, (FROM prior)) AS {name}_code" for name in _TARGET_ENCODED_COLUMNS)}
FROM new_users {"".join(map(_build_encoding_join_sql, _TARGET_ENCODED_COLUMNS))}
"""

PRICE_FEATURES = (
    f"SELECT id, price, {', '.join(_PRICE_FEATURE_EXPRS)} FROM {_LABELLED_LISTINGS}"
)

_CHURN_TRAINING = f"(SELECT *, target AS label FROM {LABELLED_SUBSCRIBERS})"

CHURN_FEATURES = _build_features_sql(
    _CHURN_TRAINING, _STRING_COLUMNS, _CHARGE_COLUMNS, "value"
)

NEW_SUBSCRIBER_FEATURES = _build_features_sql(
    _CHURN_TRAINING, _STRING_COLUMNS, _CHARGE_COLUMNS, "value", NEW_SUBSCRIBERS
)

_LISTING_FEATURES = _build_features_sql(
    f"(SELECT *, flat_id AS id, price AS label FROM {build_cleaning_sql('mid')})",
    _LISTING_CATEGORIES,
    (*AREAS, *BUILDING_DOUBLES),
    "try_cast(value AS BIGINT), value",
)

ENCODED_LISTINGS = (
    f"SELECT id AS flat_id, feature_name, feature_value FROM ({_LISTING_FEATURES})"
)

OUT_OF_FOLD_FEATURES = f"""
SELECT id, fold,
       {_build_out_of_fold_encoding_sql("build_type", "price")} AS build_type_code,
       {_build_out_of_fold_encoding_sql("build_year", "price")} AS build_year_code,
       {_scaled("total_area", _OUT_OF_FOLD_WINDOW)} AS total_area_scaled,
       {_scaled("kitchen_area", _OUT_OF_FOLD_WINDOW)} AS kitchen_area_scaled
FROM {_LISTINGS_WITH_FOLDS}
"""

PRICE_BASELINE_METRICS = union_all(
    f"""
    SELECT '{baseline}' AS baseline, fold, {REGRESSION_METRICS}
    FROM (SELECT fold, price, {predicted} AS predicted FROM {_LISTINGS_WITH_FOLDS}) GROUP BY fold
    """
    for baseline, predicted in (
        ("mean", f"avg(price) OVER ({_OUT_OF_FOLD_WINDOW})"),
        ("rooms", _build_out_of_fold_encoding_sql("rooms", "price")),
    )
)

_ENCODER_SCORES = union_all(f"""
    SELECT '{name}' AS column_name, fold, target, {_build_out_of_fold_encoding_sql(name, "target")} AS score
    FROM {STRATIFIED_FOLDS}
    """ for name in _TARGET_ENCODED_COLUMNS)

CHURN_ENCODER_METRICS = f"""
SELECT column_name, fold, n_positive + n_negative AS n_rows, roc_auc
FROM ({build_rank_sum_auc_sql(f"({_ENCODER_SCORES})", "column_name, fold")})
"""
