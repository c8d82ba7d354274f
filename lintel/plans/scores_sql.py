"""DuckDB SQL equivalents of the queries in ``lintel.plans.scores``."""

from __future__ import annotations

from lintel.plans.common_sql import VALID_PRICE_SCORES, REGRESSION_METRICS, is_nan

VALID_CHURN_SCORES = f"""(
    SELECT DISTINCT * FROM churn_scores WHERE target IN (0, 1) AND NOT {is_nan("score")}
)"""


def build_rank_sum_auc_sql(relation: str, group_by: str) -> str:
    """Build SQL for the ROC AUC of ``score`` against ``target`` (Mann-Whitney with mid-ranks)."""
    return f"""
    SELECT {group_by}, count(*) FILTER (target = 1) AS n_positive,
           count(*) FILTER (target = 0) AS n_negative,
           (sum(target * mid_rank) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM {relation}
    )
    GROUP BY {group_by}
    """


PRICE_METRICS_BY_FOLD = f"""
SELECT model_name, fold, {REGRESSION_METRICS} FROM {VALID_PRICE_SCORES} GROUP BY model_name, fold
"""

MEAN_PRICE_METRICS = f"""
SELECT model_name, count(*)::INT AS n_folds, round_even(avg(r2), 3) AS test_r2,
       round_even(avg(neg_mse), 3) AS test_neg_mean_squared_error,
       round_even(avg(neg_mape), 3) AS test_neg_mean_absolute_percentage_error
FROM ({PRICE_METRICS_BY_FOLD}) GROUP BY model_name
"""

CLASSIFICATION_METRICS_BY_FOLD = f"""
SELECT model_name, fold,
       count(*) FILTER (target = 1 AND score > 0.5) AS tp,
       count(*) FILTER (target = 0 AND score > 0.5) AS fp,
       count(*) FILTER (target = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (target = 0 AND score <= 0.5) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc_labels
FROM {VALID_CHURN_SCORES} GROUP BY model_name, fold
"""

ROC_AUC_BY_FOLD = build_rank_sum_auc_sql(VALID_CHURN_SCORES, "model_name, fold")

POOLED_ROC_AUC = build_rank_sum_auc_sql(VALID_CHURN_SCORES, "model_name")

BEST_CUTOFFS = f"""
WITH candidates AS (
    SELECT DISTINCT model_name, score AS cutoff,
           count(*) FILTER (target = 1) OVER above AS tp,
           count(*) FILTER (target = 0) OVER above AS fp,
           count(*) FILTER (target = 1) OVER model - tp AS fn,
           count(*) FILTER (target = 0) OVER model - fp AS tn,
           2 * tp / (2 * tp + fp + fn) AS f1,
           coalesce(2 * count(*) FILTER (target = 1 AND score > 0.5) OVER model
               / nullif(count(*) FILTER (score > 0.5) OVER model + tp + fn, 0), 0) AS default_f1
    FROM {VALID_CHURN_SCORES}
    WINDOW model AS (PARTITION BY model_name),
           above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, cutoff DESC) = 1
"""
