"""DuckDB SQL equivalents of the queries in ``lintel.plans.splits``."""

from __future__ import annotations

from lintel.plans.common_sql import LABELLED_SUBSCRIBERS, STRATIFIED_FOLDS

FLAT_FOLDS = """
SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_pos,
       (ntile(5) OVER (ORDER BY id) - 1)::INT AS fold
FROM flats
"""

SUBSCRIBER_FOLDS = f"SELECT id, target, fold FROM {STRATIFIED_FOLDS}"

CLASS_WEIGHTS = f"""
SELECT id, target, max(size) OVER () / size AS weight
FROM (SELECT id, target, count(*) OVER (PARTITION BY target) AS size FROM {LABELLED_SUBSCRIBERS})
"""
