"""SQL fragments shared by the DuckDB reference queries.

To provide an independent check, they reimplement the rules without the library's constants and
use simple full-table windows and joins.
"""

from __future__ import annotations

from collections.abc import Iterable

MEASURES = (
    "floor",
    "kitchen_area",
    "living_area",
    "rooms",
    "total_area",
    "price",
    "build_year",
    "building_type_int",
    "latitude",
    "longitude",
    "ceiling_height",
    "flats_count",
    "floors_total",
)
FLAGS = ("is_apartment", "studio", "has_elevator")
AREAS = ("kitchen_area", "living_area", "total_area")
BUILDING_DOUBLES = ("latitude", "longitude", "ceiling_height")

FLAT_VALUE_COLUMNS = "floor, is_apartment, kitchen_area, living_area, rooms, studio, total_area, price, building_id"

LISTING_COLUMNS = """
    flat_id, floor, is_apartment AS apartment, kitchen_area, living_area, rooms, studio,
    total_area, price, building_id AS build_id, build_year, building_type_int AS build_type,
    latitude, longitude, ceiling_height, flats_count, floors_total, has_elevator
"""

TRAINING_VALUE_COLUMNS = """
    floor, is_apartment::INT AS apartment, kitchen_area, living_area, rooms, studio::INT AS studio,
    total_area, price, build_year, building_type_int AS build_type, latitude, longitude,
    ceiling_height, flats_count, floors_total, has_elevator::INT AS has_elevator
"""

STATISTICS = """
    count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
"""

REGRESSION_METRICS = """
    count(*) AS n_rows,
    CASE WHEN min(price) = max(price) THEN bool_and(price = predicted)::DOUBLE
         ELSE 1 - avg((price - predicted) ** 2) / var_pop(price) END AS r2,
    -avg((price - predicted) ** 2) AS neg_mse,
    -avg(abs(price - predicted) / greatest(abs(price), 2 ** -52)) AS neg_mape
"""


def is_nan(name: str) -> str:
    """Build a NaN check using a string cast.

    Avoids ``isnan``, which DuckDB may optimize away because Parquet statistics exclude NaN.
    """
    return f"({name}::VARCHAR LIKE '%nan')"


def replace_nan_with_null(table: str, *double_cols: str) -> str:
    replacements = ", ".join(
        f"if({is_nan(name)}, NULL, {name}) AS {name}" for name in double_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


FLATS = replace_nan_with_null("flats", *AREAS)
BUILDINGS = replace_nan_with_null("buildings", *BUILDING_DOUBLES)
UPDATES = f"(SELECT DISTINCT * FROM {replace_nan_with_null('flat_updates', *AREAS)})"
PAST_LISTINGS = replace_nan_with_null("past_listings", *AREAS, *BUILDING_DOUBLES)
SUBSCRIBERS = replace_nan_with_null("users_churn", "monthly_charges", "total_charges")
NEW_SUBSCRIBERS = replace_nan_with_null("new_users", "monthly_charges", "total_charges")
LABELLED_SUBSCRIBERS = f"(SELECT * FROM {SUBSCRIBERS} WHERE target IN (0, 1))"
VALID_PRICE_SCORES = f"""(
    SELECT DISTINCT * FROM price_scores WHERE price IS NOT NULL AND NOT {is_nan("predicted")}
)"""

UPDATED_FLATS = f"""(
    SELECT * EXCLUDE (changed_at) FROM (
        SELECT id, {FLAT_VALUE_COLUMNS}, NULL::BIGINT AS last_update_id, NULL AS changed_at FROM {FLATS}
        UNION ALL
        SELECT flat_id, {FLAT_VALUE_COLUMNS}, update_id, changed_at
        FROM {UPDATES} WHERE flat_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY changed_at DESC NULLS LAST, last_update_id DESC) = 1
)"""

STRATIFIED_FOLDS = f"""(
    WITH classes AS (
        SELECT target, count(*) AS m, sum(count(*)) OVER (ORDER BY min(id)) - count(*) AS o
        FROM {LABELLED_SUBSCRIBERS} GROUP BY target
    ), shares AS (
        SELECT target, fold, m // 5 + (((fold - o) % 5 + 5) % 5 < m % 5)::INT AS size
        FROM (SELECT *, unnest(range(5))::INT AS fold FROM classes)
    ), blocks AS (
        SELECT *, sum(size) OVER (PARTITION BY target ORDER BY fold) AS last_place FROM shares
    )
    SELECT r.* EXCLUDE (place), b.fold
    FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY id) AS place FROM {LABELLED_SUBSCRIBERS}) r
    JOIN blocks b ON r.target = b.target AND place > last_place - size AND place <= last_place
)"""


def build_listings_sql(flats: str = FLATS) -> str:
    return f"""(
        SELECT flat.id AS flat_id, flat.* EXCLUDE (id), building.* EXCLUDE (id)
        FROM {flats} flat JOIN {BUILDINGS} building ON flat.building_id = building.id
    )"""


LISTINGS = build_listings_sql()

# Per rule set: the deduplication HAVING clause, the flag columns compared and the price filter.
CLEANING_RULES = {
    "live": ("count(*) >= 1", FLAGS, "price > 99999"),
    "basic": ("count(*) = 1", FLAGS, "price > 99999"),
    "mid": (
        "count(*) = 1",
        ("is_apartment", "has_elevator"),
        "price > 800000 AND price < 5e8",
    ),
    "high": (
        "count(*) = 1",
        ("is_apartment", "has_elevator"),
        "price > 1100000 AND price < 5e8",
    ),
}


def build_dedup_sql(variant: str, relation: str = LISTINGS) -> str:
    count_filter, flag_cols, _ = CLEANING_RULES[variant]
    dedup_cols = ", ".join((*MEASURES, *flag_cols))
    return f"(SELECT min(flat_id) AS flat_id, {dedup_cols} FROM {relation} GROUP BY ALL HAVING {count_filter})"


def build_price_filter_sql(variant: str, relation: str = LISTINGS) -> str:
    return f"(SELECT * FROM {build_dedup_sql(variant, relation)} WHERE {CLEANING_RULES[variant][2]})"


def is_inside_fences(name: str) -> str:
    """Build a window predicate that checks whether a value is within the IQR fences.

    The predicate is true for an all-null column; otherwise a null value yields null.
    """
    q1, q3 = (f"quantile_cont({name}::DOUBLE, {p}) OVER ()" for p in (0.25, 0.75))
    return f"""(count({name}) OVER () = 0
        OR {name} BETWEEN {q1} - 1.5 * ({q3} - {q1}) AND {q3} + 1.5 * ({q3} - {q1}))"""


def build_cleaning_sql(variant: str, relation: str = LISTINGS) -> str:
    within_fences = " AND ".join(map(is_inside_fences, MEASURES))
    return f"(SELECT * FROM {build_price_filter_sql(variant, relation)} QUALIFY {within_fences})"


def build_unpivot_sql(relation: str, value_cols: tuple[str, ...], *id_cols: str) -> str:
    """Build SQL that unpivots ``value_cols`` to ``column_name`` and a double ``x``, keeping ``id_cols``."""
    values = ", ".join(f"{name}::DOUBLE" for name in value_cols)
    unnest_exprs = f"unnest({list(value_cols)}) AS column_name, unnest([{values}]) AS x"
    return f"(SELECT {', '.join((*id_cols, unnest_exprs))} FROM {relation})"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
