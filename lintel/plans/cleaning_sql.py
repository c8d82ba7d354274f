"""DuckDB reference queries for ``lintel.plans.cleaning``."""

from __future__ import annotations

from lintel.plans.common_sql import (
    FLAGS,
    LISTINGS,
    MEASURES,
    CLEANING_RULES,
    STATISTICS,
    SUBSCRIBERS,
    TRAINING_VALUE_COLUMNS,
    UPDATED_FLATS,
    build_cleaning_sql,
    build_dedup_sql,
    is_inside_fences,
    build_listings_sql,
    build_unpivot_sql,
    build_price_filter_sql,
    union_all,
    replace_nan_with_null,
)

_COMPARED_COLUMNS = ", ".join((*MEASURES, *FLAGS))

CLEAN_LISTINGS = f"""
SELECT row_number() OVER (ORDER BY flat_id) AS id, {TRAINING_VALUE_COLUMNS} FROM {build_cleaning_sql("live")}
"""

STRICT_CLEAN_LISTINGS = union_all(
    f"SELECT '{variant}' AS variant, flat_id, total_area, price FROM {build_cleaning_sql(variant)}"
    for variant in ("basic", "mid", "high")
)

STATISTICS_BY_STAGE = union_all(
    f"""
    SELECT '{stage}' AS stage, column_name, {STATISTICS}
    FROM {build_unpivot_sql(relation, MEASURES)} GROUP BY column_name
    """
    for stage, relation in (("raw", LISTINGS), ("clean", build_cleaning_sql("basic")))
)

ROW_COUNTS_BY_RULE_SET = union_all(f"""
    SELECT '{variant}' AS variant, (SELECT count(*) FROM {LISTINGS}) AS n_joined,
           (SELECT count(*) FROM {build_dedup_sql(variant)}) AS n_deduplicated,
           (SELECT count(*) FROM {build_price_filter_sql(variant)}) AS n_priced,
           count(*) AS n_clean, avg(price) AS mean_price
    FROM {build_cleaning_sql(variant)}
    """ for variant in CLEANING_RULES)

DUPLICATE_LISTING_GROUPS = f"""
SELECT flat_id, min(flat_id) OVER equal AS first_flat_id, count(*) OVER equal AS group_size
FROM {LISTINGS} WINDOW equal AS (PARTITION BY {_COMPARED_COLUMNS}) QUALIFY group_size > 1
"""

DISTINCT_SUBSCRIPTIONS = f"""
SELECT first_id AS id, customer_id, target, copies
FROM (
    SELECT min(id) AS first_id, count(*) AS copies, * EXCLUDE (id) FROM {SUBSCRIBERS} GROUP BY ALL
)
"""

CLEAN_EVENTS = f"""
SELECT first_id AS event_id, user_id, event_type, value
FROM (
    SELECT min(event_id) AS first_id, * EXCLUDE (event_id)
    FROM {replace_nan_with_null("events", "value")} GROUP BY ALL
)
QUALIFY {is_inside_fences("value")}
"""

_FENCE_CHECK_CTES = f"""
cells AS (SELECT * FROM {build_unpivot_sql(build_price_filter_sql("live"), MEASURES, "flat_id")}),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM cells GROUP BY column_name
), tested AS (
    SELECT *, q1 IS NOT NULL AND (x IS NULL OR x < low_fence OR x > high_fence) AS fails
    FROM cells JOIN fences USING (column_name)
)
"""

FENCE_REPORT = f"""
WITH {_FENCE_CHECK_CTES}
SELECT column_name, q1, q3, low_fence, high_fence,
       count(*) FILTER (x IS NULL) AS n_null, count(*) FILTER (x < low_fence) AS n_below,
       count(*) FILTER (x > high_fence) AS n_above,
       count(*) FILTER (fails AND failures = 1) AS n_only
FROM (SELECT *, sum(fails::INT) OVER (PARTITION BY flat_id) AS failures FROM tested)
GROUP BY ALL
"""

REJECTED_FLATS = f"""
WITH {_FENCE_CHECK_CTES}
SELECT id AS flat_id, 'no_building' AS reason, NULL::VARCHAR AS failed_column,
       NULL::BIGINT AS kept_flat_id
FROM flats WHERE id NOT IN (SELECT flat_id FROM {LISTINGS})
UNION ALL
SELECT flat_id, 'duplicate', NULL, first_flat_id
FROM ({DUPLICATE_LISTING_GROUPS}) WHERE flat_id > first_flat_id
UNION ALL
SELECT flat_id, 'price', NULL, NULL
FROM {build_dedup_sql("live")} WHERE price IS NULL OR price <= 99999
UNION ALL
SELECT flat_id, if(bool_or(x IS NULL), 'missing_value', 'outlier'),
       coalesce(min(column_name) FILTER (x IS NULL), min(column_name)), NULL
FROM tested WHERE fails GROUP BY flat_id
"""

CLEAN_TABLE_CHANGES = f"""
WITH earlier AS (SELECT flat_id, price, row({_COMPARED_COLUMNS}) AS content FROM {build_cleaning_sql("live")}),
later AS (
    SELECT flat_id, price, row({_COMPARED_COLUMNS}) AS content
    FROM {build_cleaning_sql("live", build_listings_sql(UPDATED_FLATS))}
)
SELECT coalesce(earlier.flat_id, later.flat_id) AS flat_id,
       CASE WHEN earlier.flat_id IS NULL THEN 'added'
            WHEN later.flat_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       earlier.price AS old_price, later.price AS new_price
FROM earlier FULL JOIN later ON earlier.flat_id = later.flat_id
WHERE earlier.content IS DISTINCT FROM later.content
"""
