"""Source tables with injected edge cases. All corrupted values are synthetic test data."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lintel.schemas import SNAPSHOT, SOURCE_TABLES

NAN = float("nan")
NON_NULL_COLUMNS = {
    "id",
    "update_id",
    "changed_at",
    "score_id",
    "scored_at",
    "model_name",
    "fold",
    "event_id",
}
ID_COLUMNS = {"id", "flat_id", "building_id", "update_id", "score_id"}

EDGE_CASE_TEXTS = [
    "",
    "null",
    " Card",
    "card",
    "é",
    "é",
    "～",
    "\U0001f3e0",
    'a,"b"\nc',
    "x.y`z",
]

EDGE_CASE_FILES = {
    "only header.csv": [",".join(reversed(SNAPSHOT.names))],
    "_blank/first+line%20.csv": ["", "1", "", "1,2"],
    "foreign.csv": ["a,b", "a,b", "1,x", ",", "1"],
    "twice.csv": [",".join([*SNAPSHOT.names, "floor"]), ",".join(["1"] * 16 + ["x"])],
    "numbers.csv": [
        "rooms,price,latitude,rooms,",
        "2147483647,9223372036854775807,-0.0,x,",
        "2147483648,1,1,1,",
        "1,9223372036854775808,1,1,",
        "-2147483648,-9223372036854775808.000,007.50,,",
        "3.5,1,1,1,",
        "3.,1,1,1,",
        "+3,1,1,1,",
        "1,1,1e3,1,",
        "1,1,NaN,1,",
        "1,1,.5,1,",
        "٣,1,1,1,",
        "1 ,1,1,1,",
        "-0,00000000000000000000000000001,1,1,",
        "rooms,price,latitude,rooms,",
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in [*SOURCE_TABLES, "events"]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == "snapshot_lines":
            _add_edge_case_files(rows)
        else:
            _inject_special_values(rows, rng)
            _EDGE_CASE_INJECTORS.get(name, lambda *_: None)(rows, rng)
            _remap_ids_to_extremes(rows)
        if name in ("flat_updates", "price_scores", "churn_scores"):
            rows = _simulate_redeliveries(rows, table.column_names[0])
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _inject_special_values(rows: list[dict], dice: random.Random) -> None:
    for row in rows:
        for name, value in row.items():
            if name not in NON_NULL_COLUMNS and dice.random() < 0.01:
                special_values = [None, NAN, -0.0, 0.0]
                row[name] = (
                    dice.choice(special_values) if isinstance(value, float) else None
                )
            if name in ("changed_at", "scored_at") and dice.random() < 0.05:
                row[name] = datetime(1970, 1, 1, tzinfo=UTC) - timedelta(
                    microseconds=dice.randint(0, 1)
                )


def _remap_ids_to_extremes(rows: list[dict]) -> None:
    """Make low IDs negative and high IDs large enough to lose precision as doubles."""
    for row in rows:
        for name in ID_COLUMNS & row.keys():
            if row[name] is not None:
                row[name] += 2**62 if row[name] > 3000 else -2000


def _simulate_redeliveries(rows: list[dict], key: str) -> list[dict]:
    """Make rows sharing a message ID identical, and append many duplicates of one message."""
    first_row_by_key = {}
    return [first_row_by_key.setdefault(row[key], row) for row in rows] + [rows[0]] * (
        len(rows) // 2
    )


def _inject_flat_edge_cases(rows: list[dict], dice: random.Random) -> None:
    template_row = next(
        dict(row) for row in rows if all(value is not None for value in row.values())
    )
    for row in rows:
        random_value = dice.random()
        if random_value < 0.33:
            row.update(template_row, id=row["id"])
        elif random_value < 0.45:
            row["building_id"] = template_row["building_id"]


def _inject_building_edge_cases(rows: list[dict], dice: random.Random) -> None:
    for row in rows:
        row["ceiling_height"] = dice.choice([None, NAN])
        row["building_type_int"] = dice.choice([9, 10])
        if row["longitude"]:
            row["longitude"] *= -1


def _inject_update_edge_cases(rows: list[dict], dice: random.Random) -> None:
    for row in dice.sample(rows, len(rows) // 3):
        row.update(flat_id=999_999, changed_at=dice.choice(rows[:2])["changed_at"])


def _inject_past_listing_edge_cases(rows: list[dict], dice: random.Random) -> None:
    for row in rows:
        row["ceiling_height"] = 2.75
        row["build_type"] = dice.choice([3, 5, None])
    rows[3]["price"] = 0


def _inject_subscriber_edge_cases(rows: list[dict], dice: random.Random) -> None:
    for row in rows:
        row["family_plan"] = dice.choice(["null", None])
        for name in ("payment_method", "sales_office"):
            if dice.random() < 0.2:
                row[name] = dice.choice(EDGE_CASE_TEXTS)


def _inject_churn_score_edge_cases(rows: list[dict], dice: random.Random) -> None:
    for row in dice.sample(rows, len(rows) // 3):
        row.update(
            model_name="crowded",
            score=0.5 + (dice.randint(-9, 9) + 4 * (row["target"] or 0)) * 1e-13,
        )
    rows[5]["target"] = 2


def _inject_event_edge_cases(rows: list[dict], dice: random.Random) -> None:
    for row in dice.sample(rows, 50):
        rows += [
            dict(row),
            {**row, "event_id": row["event_id"] + 1},
            {**row, "value": 1.0},
        ]


def _add_edge_case_files(rows: list[dict]) -> None:
    for name, lines in EDGE_CASE_FILES.items():
        for text in lines:
            rows.append(
                {"line_id": 2**40 + len(rows), "file_name": name, "line_text": text}
            )


_EDGE_CASE_INJECTORS = {
    "flats": _inject_flat_edge_cases,
    "buildings": _inject_building_edge_cases,
    "flat_updates": _inject_update_edge_cases,
    "past_listings": _inject_past_listing_edge_cases,
    "users_churn": _inject_subscriber_edge_cases,
    "new_users": _inject_subscriber_edge_cases,
    "churn_scores": _inject_churn_score_edge_cases,
    "events": _inject_event_edge_cases,
}
