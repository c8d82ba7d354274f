"""DuckDB SQL equivalents of the final tables produced by ``lintel.plans.streams``."""

from __future__ import annotations

from lintel.plans.common_sql import (
    FLAT_VALUE_COLUMNS,
    FLATS,
    LABELLED_SUBSCRIBERS,
    LISTING_COLUMNS,
    VALID_PRICE_SCORES,
    REGRESSION_METRICS,
    UPDATED_FLATS,
    UPDATES,
    build_listings_sql,
    build_unpivot_sql,
    union_all,
)

_VALIDATED_COLUMNS = (
    "floor",
    "kitchen_area",
    "living_area",
    "rooms",
    "total_area",
    "price",
)
_PROFILED_COLUMNS = ("price", "total_area", "kitchen_area", "living_area")
_KEYED_UPDATES = (
    f"(SELECT * RENAME (flat_id AS id) FROM {UPDATES} WHERE flat_id IS NOT NULL)"
)

LISTING_HISTORY = (
    f"SELECT update_id, {LISTING_COLUMNS} FROM {build_listings_sql(_KEYED_UPDATES)}"
)

CURRENT_FLATS = f"SELECT * FROM {UPDATED_FLATS}"

DISTINCT_FLATS = f"""
SELECT min(id) AS id, {FLAT_VALUE_COLUMNS}, count(*) AS copies FROM {FLATS} GROUP BY ALL
"""

UPDATE_VALIDATION_RESULTS = f"""
WITH fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM {build_unpivot_sql(FLATS, _VALIDATED_COLUMNS, "price")} WHERE price > 99999 GROUP BY column_name
)
SELECT update_id, flat_id,
       CASE WHEN flat_id IS NULL THEN 'null_key'
            WHEN price IS NULL OR price <= 99999 THEN 'price'
            WHEN bool_or(x IS NULL AND q1 IS NOT NULL) THEN 'missing_value'
            WHEN bool_or(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) THEN 'outlier'
            ELSE 'accepted' END AS verdict
FROM {build_unpivot_sql(UPDATES, _VALIDATED_COLUMNS, "update_id", "flat_id", "price")}
LEFT JOIN fences USING (column_name)
GROUP BY update_id, flat_id, price
"""

DAILY_PROFILE = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, column_name,
       count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, max(x) AS max_value
FROM {build_unpivot_sql(UPDATES, _PROFILED_COLUMNS, "changed_at")} GROUP BY ALL
"""

DAILY_ERRORS = f"""
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {REGRESSION_METRICS}
FROM {VALID_PRICE_SCORES} GROUP BY model_name, score_date
"""

CATEGORY_TOTALS = union_all(f"""
    SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows,
           count(*) FILTER (target = 1) AS n_positive,
           if(n_rows = 1, prior, (n_positive + prior) / (n_rows + 1)) AS category_code
    FROM (SELECT *, avg(target) OVER () AS prior FROM {LABELLED_SUBSCRIBERS}) GROUP BY {name}, prior
    """ for name in ("contract_type", "payment_method", "sales_office"))
