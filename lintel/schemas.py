"""Schemas for the source tables and job output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


FLATS = build_schema(
    id=BIGINT,
    floor=INT,
    is_apartment=BOOLEAN,
    kitchen_area=DOUBLE,
    living_area=DOUBLE,
    rooms=INT,
    studio=BOOLEAN,
    total_area=DOUBLE,
    price=BIGINT,
    building_id=BIGINT,
)

BUILDINGS = build_schema(
    id=BIGINT,
    build_year=INT,
    building_type_int=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ceiling_height=DOUBLE,
    flats_count=INT,
    floors_total=INT,
    has_elevator=BOOLEAN,
)

FLAT_UPDATES = build_schema(
    *build_schema(update_id=BIGINT, changed_at=TIMESTAMP, flat_id=BIGINT),
    *drop_fields(FLATS, "id"),
)

# Track each flat's last applied update so that a late-arriving one cannot overwrite newer data.
CURRENT_FLATS = build_schema(*FLATS, last_update_id=BIGINT, last_changed_at=TIMESTAMP)

LISTINGS = build_schema(
    flat_id=BIGINT,
    floor=INT,
    apartment=BOOLEAN,
    kitchen_area=DOUBLE,
    living_area=DOUBLE,
    rooms=INT,
    studio=BOOLEAN,
    total_area=DOUBLE,
    price=BIGINT,
    build_id=BIGINT,
    build_year=INT,
    build_type=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ceiling_height=DOUBLE,
    flats_count=INT,
    floors_total=INT,
    has_elevator=BOOLEAN,
)

TRAINING = build_schema(
    id=BIGINT,
    floor=INT,
    apartment=INT,
    kitchen_area=DOUBLE,
    living_area=DOUBLE,
    rooms=INT,
    studio=INT,
    total_area=DOUBLE,
    price=BIGINT,
    build_year=INT,
    build_type=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ceiling_height=DOUBLE,
    flats_count=INT,
    floors_total=INT,
    has_elevator=INT,
)

SNAPSHOT = drop_fields(TRAINING, "id")

SNAPSHOT_LINES = build_schema(line_id=BIGINT, file_name=TEXT, line_text=TEXT)

SUBSCRIBERS = build_schema(
    id=BIGINT,
    customer_id=TEXT,
    begin_date=DATE,
    end_date=DATE,
    contract_type=TEXT,
    paperless=TEXT,
    payment_method=TEXT,
    line_type=TEXT,
    sales_office=TEXT,
    family_plan=TEXT,
    extra_lines=INT,
    monthly_charges=DOUBLE,
    total_charges=DOUBLE,
    target=INT,
)

NEW_SUBSCRIBERS = drop_fields(SUBSCRIBERS, "end_date", "target")

PRICE_SCORES = build_schema(
    score_id=BIGINT,
    scored_at=TIMESTAMP,
    model_name=TEXT,
    fold=INT,
    price=BIGINT,
    predicted=DOUBLE,
)

CHURN_SCORES = build_schema(
    score_id=BIGINT, model_name=TEXT, fold=INT, target=INT, score=DOUBLE
)

SOURCE_TABLES = {
    "flats": FLATS,
    "buildings": BUILDINGS,
    "flat_updates": FLAT_UPDATES,
    "past_listings": TRAINING,
    "snapshot_lines": SNAPSHOT_LINES,
    "users_churn": SUBSCRIBERS,
    "new_users": NEW_SUBSCRIBERS,
    "price_scores": PRICE_SCORES,
    "churn_scores": CHURN_SCORES,
}
