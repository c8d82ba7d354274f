"""DuckDB SQL equivalents of the queries in ``lintel.plans.steps``."""

from __future__ import annotations

from lintel.plans.common_sql import (
    BUILDING_DOUBLES,
    BUILDINGS,
    FLAT_VALUE_COLUMNS,
    FLATS,
    PAST_LISTINGS,
    STATISTICS,
    SUBSCRIBERS,
    build_cleaning_sql,
    is_inside_fences,
)
from lintel.schemas import INT, SNAPSHOT

_BUILDING_MEASURES = (
    "build_year",
    "building_type_int",
    "flats_count",
    "floors_total",
    *BUILDING_DOUBLES,
)
_BIGINT_CASTS = [
    f"{field.name}::BIGINT AS {field.name}"
    for field in SNAPSHOT
    if field.dataType == INT
]

RENAMED_FLATS = """
SELECT id AS flat_id, building_id AS build_id, is_apartment AS apartment, price FROM flats
"""

SUBSCRIBER_INPUTS = (
    f"SELECT * EXCLUDE (customer_id, begin_date, end_date) FROM {SUBSCRIBERS}"
)

NUMERIC_FLAT_COLUMNS = f"SELECT * EXCLUDE (is_apartment, studio) FROM {FLATS}"

FLATS_WITH_INTEGER_FLAGS = f"""
SELECT * REPLACE (is_apartment::INT AS is_apartment, studio::INT AS studio) FROM {FLATS}
"""

FLATS_ABOVE_MIN_PRICE = f"SELECT * FROM {FLATS} WHERE price > 99999"

FLATS_BELOW_MAX_PRICE = f"SELECT * FROM {FLATS} WHERE price < 500000000"

BUILDINGS_WITHOUT_OUTLIERS = f"""
SELECT * FROM {BUILDINGS} QUALIFY {" AND ".join(map(is_inside_fences, _BUILDING_MEASURES))}
"""

DEDUPLICATED_TRAINING_ROWS = f"""
SELECT * FROM {PAST_LISTINGS}
QUALIFY row_number() OVER (PARTITION BY {", ".join(SNAPSHOT.names)} ORDER BY id) = 1
"""

NEVER_DUPLICATED_FLATS = f"SELECT * FROM {FLATS} QUALIFY count(*) OVER (PARTITION BY {FLAT_VALUE_COLUMNS}) = 1"

CLEAN_FLOOR_STATISTICS = f"""
SELECT 'floor' AS column_name, {STATISTICS} FROM (SELECT floor::DOUBLE AS x FROM {build_cleaning_sql("mid")})
"""

INFERRED_TRAINING_TABLE = (
    f"SELECT * REPLACE ({', '.join(_BIGINT_CASTS)}) FROM {PAST_LISTINGS}"
)
