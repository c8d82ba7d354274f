"""DuckDB SQL equivalents of the queries in ``lintel.plans.loading``."""

from __future__ import annotations

from lintel.plans.common_sql import (
    FLATS,
    LISTING_COLUMNS,
    LISTINGS,
    PAST_LISTINGS,
    TRAINING_VALUE_COLUMNS,
    UPDATED_FLATS,
    UPDATES,
    build_listings_sql,
    union_all,
)
from lintel.schemas import SNAPSHOT

LISTING_TABLE = f"SELECT {LISTING_COLUMNS} FROM {LISTINGS}"

FIRST_LISTINGS = f"{LISTING_TABLE} ORDER BY flat_id LIMIT 5"

REFRESHED_LISTING_TABLE = (
    f"SELECT {LISTING_COLUMNS} FROM {build_listings_sql(UPDATED_FLATS)}"
)

MERGED_FLATS = f"SELECT * FROM {UPDATED_FLATS}"

FLATS_WITH_BUILDING = (
    f"SELECT * FROM {FLATS} WHERE building_id IN (SELECT id FROM buildings)"
)

SNAPSHOT_ROWS = f"SELECT * EXCLUDE (id) FROM {PAST_LISTINGS}"

DATABASE_LISTINGS = f"""
SELECT flat_id, is_apartment AS apartment, total_area, price, build_year, latitude FROM {LISTINGS}
"""

KEY_VIOLATIONS = union_all(
    f"""
    SELECT '{key}' AS key_name, if({key} IS NULL, 'missing', 'repeated') AS problem,
           {key}::VARCHAR AS key_value, count(*) AS n_rows
    FROM {key.partition('.')[0]} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """
    for key in (
        "flats.id",
        "buildings.id",
        "flat_updates.update_id",
        "flat_updates.flat_id",
        "users_churn.customer_id",
    )
)

INSERT_OUTCOMES = f"""
SELECT update_id, flat_id,
       CASE WHEN flat_id IS NULL THEN 'null_key'
            WHEN flat_id IN (SELECT id FROM flats) THEN 'exists'
            WHEN count(*) OVER (PARTITION BY flat_id) > 1 THEN 'repeated'
            ELSE 'inserted' END AS outcome
FROM {UPDATES}
"""

EXTENDED_TRAINING_TABLE = f"""
SELECT * FROM {PAST_LISTINGS}
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM past_listings) + row_number() OVER (ORDER BY flat_id),
       {TRAINING_VALUE_COLUMNS}
FROM {LISTINGS} WHERE price > 99999
"""

SNAPSHOT_BODY_CTES = """
headers AS (
    SELECT file_name, min(line_id) AS header_id, arg_min(line_text, line_id) AS header,
           string_split(arg_min(line_text, line_id), ',') AS names
    FROM snapshot_lines GROUP BY file_name
), body AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM snapshot_lines JOIN headers USING (file_name) WHERE line_id > header_id
)
"""


def _build_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _build_cast_sql(name: str, data_type: str) -> str:
    field_sql = _build_field_sql(name)
    if data_type == "double":
        double_sql = f"try_cast({field_sql} AS DOUBLE)"
        return f"if(regexp_full_match({field_sql}, '-?[0-9]+([.][0-9]+)?'), {double_sql}, NULL)"
    integer_sql = f"try_cast(split_part({field_sql}, '.', 1) AS {data_type})"
    return (
        f"if(regexp_full_match({field_sql}, '-?[0-9]+([.]0+)?'), {integer_sql}, NULL)"
    )


_CAST_EXPRS = {
    field.name: _build_cast_sql(field.name, field.dataType.simpleString())
    for field in SNAPSHOT
}
_PARSEABLE_PREDICATES = [
    f"({_build_field_sql(name)} IS NULL OR {expr} IS NOT NULL)"
    for name, expr in _CAST_EXPRS.items()
]

TYPED_SNAPSHOT_LINES = f"""
WITH {SNAPSHOT_BODY_CTES}
SELECT line_id, file_name, {", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRS.items())}
FROM body
WHERE line_text <> '' AND len(fields) = len(names) AND {" AND ".join(_PARSEABLE_PREDICATES)}
"""

SNAPSHOT_TYPES = f"""
WITH {SNAPSHOT_BODY_CTES}, cells AS (
    SELECT file_name, unnest(range(len(fields))) AS column_pos, unnest(fields) AS field
    FROM body WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
)
SELECT file_name, column_pos::INT AS column_pos, column_name,
       CASE WHEN count(*) FILTER (field <> '') = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(field, '(-?[0-9]{{1,18}})?')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '(-?[0-9]+([.][0-9]+)?)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (field <> '') AS n_values, count(*) FILTER (field = '') AS n_empty
FROM (
    SELECT file_name, unnest(range(len(names))) AS column_pos, unnest(names) AS column_name
    FROM headers
) LEFT JOIN cells USING (file_name, column_pos)
GROUP BY file_name, column_pos, column_name
"""
