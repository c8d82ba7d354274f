"""DuckDB SQL equivalents of the queries in ``lintel.plans.profiling``."""

from __future__ import annotations

from lintel.plans.common_sql import (
    BUILDINGS,
    FLATS,
    LISTINGS,
    PAST_LISTINGS,
    STATISTICS,
    SUBSCRIBERS,
    build_cleaning_sql,
    build_unpivot_sql,
    union_all,
)
from lintel.schemas import SNAPSHOT, SOURCE_TABLES

_PROFILED_TABLES = {"flats": FLATS, "buildings": BUILDINGS, "users_churn": SUBSCRIBERS}
_NON_FEATURE_COLUMNS = (
    "id",
    "building_id",
    "customer_id",
    "begin_date",
    "end_date",
    "price",
    "target",
)


def _get_column_types(table: str) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in SOURCE_TABLES[table]}


def _get_numeric_columns(table: str) -> tuple[str, ...]:
    return tuple(
        name
        for name, data_type in _get_column_types(table).items()
        if data_type in ("int", "bigint", "double")
    )


def _build_column_role_sql(
    table: str, name: str, data_type: str, category_types: tuple[str, ...]
) -> str:
    labels = f"'{table}' AS table_name, '{name}' AS column_name"
    if data_type in category_types:
        role = f"if(count(DISTINCT {name}) = 2, 'binary', 'categorical')"
        return f"SELECT {labels}, {role} AS role, count(DISTINCT {name}) AS n_distinct FROM {table}"
    role = "numeric" if data_type == "double" else "dropped"
    return f"SELECT {labels}, '{role}' AS role, NULL::BIGINT AS n_distinct"


def _build_histograms_sql(unpivot_sql: str, bin_count_expr: str) -> str:
    return f"""
    WITH cells AS (SELECT * FROM {unpivot_sql} WHERE x IS NOT NULL),
    layouts AS (
        SELECT column_name, lo, hi, if(lo = hi, 1, {bin_count_expr})::BIGINT AS k
        FROM (
            SELECT column_name, min(x) AS lo, max(x) AS hi, count(*) AS n,
                   quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
            FROM cells GROUP BY column_name
        )
    ), counts AS (
        SELECT column_name, if(x = hi, k - 1, floor((x - lo) * k / (hi - lo))) AS bin_no,
               count(*) AS n_rows
        FROM cells JOIN layouts USING (column_name) GROUP BY ALL
    )
    SELECT column_name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / k AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / k AS bin_high, coalesce(n_rows, 0) AS n_rows
    FROM (SELECT *, unnest(range(k)) AS bin_no FROM layouts)
    LEFT JOIN counts USING (column_name, bin_no)
    """


TABLE_PROFILE = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_pos,
           '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
           count(DISTINCT {name}) AS n_distinct
    FROM {relation}
    """
    for table, relation in _PROFILED_TABLES.items()
    for position, (name, data_type) in enumerate(_get_column_types(table).items())
)

TABLE_STATISTICS = union_all(f"""
    SELECT '{table}' AS table_name, column_name, {STATISTICS}
    FROM {build_unpivot_sql(relation, _get_numeric_columns(table))} GROUP BY column_name
    """ for table, relation in _PROFILED_TABLES.items())

PRICES_BY_BUILDING = f"""
SELECT building_id, build_year, {STATISTICS}
FROM (SELECT *, price::DOUBLE AS x FROM {LISTINGS} WHERE price > 99999)
GROUP BY building_id, build_year
"""

PRICES_BY_BOUNDS = union_all(f"""
    SELECT {low}::BIGINT AS low_bound, {high}::BIGINT AS high_bound, {STATISTICS}
    FROM (SELECT price::DOUBLE AS x FROM flats WHERE price > {low} AND price < {high})
    """ for low in (0, 99999, 800000, 1100000) for high in (500000000, 1000000000))

COLUMN_ROLES = union_all(
    _build_column_role_sql(table, name, data_type, category_types)
    for table, category_types in (
        ("past_listings", ("int", "bigint")),
        ("flats", ("int", "bigint", "boolean")),
        ("users_churn", ("string",)),
    )
    for name, data_type in _get_column_types(table).items()
    if name not in _NON_FEATURE_COLUMNS
)

_AUTO_BIN_COUNT_EXPR = "ceil((hi - lo) / least(nullif(2 * iqr / n ** (1 / 3), 0), (hi - lo) / (log2(n) + 1)))"

BUILDING_SIZE_HISTOGRAM = f"""
SELECT * EXCLUDE (column_name)
FROM ({_build_histograms_sql(build_unpivot_sql(LISTINGS, ("flats_count",)), _AUTO_BIN_COUNT_EXPR)})
"""

CLEAN_SIZE_HISTOGRAM = f"""
SELECT * EXCLUDE (column_name)
FROM ({_build_histograms_sql(build_unpivot_sql(build_cleaning_sql("basic"), ("flats_count",)), _AUTO_BIN_COUNT_EXPR)})
"""

TRAINING_HISTOGRAMS = _build_histograms_sql(
    build_unpivot_sql(PAST_LISTINGS, tuple(SNAPSHOT.names)), "20"
)
