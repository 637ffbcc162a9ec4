"""DuckDB reference queries for the monitoring jobs, kept as simple as possible."""

from churnspan.plans.preparation_sql import PREDICTORS
from churnspan.plans.scoring_sql import (
    BASELINE_BY_DAY,
    expand_scopes,
    build_tree_traversal_ctes,
    with_margin,
)
from churnspan.plans.survival_sql import build_concordance_sql, build_kaplan_meier_sql

FEATURE_IMPORTANCE = f"""
    SELECT feature, count(node_no) AS splits, count(node_no) / nullif(sum(count(node_no)) OVER (), 0) AS share,
           (row_number() OVER (ORDER BY count(node_no) DESC, feature))::INT AS importance_rank
    FROM ({PREDICTORS}) LEFT JOIN (FROM model_nodes WHERE NOT is_leaf) USING (feature) GROUP BY feature"""

MODEL_CONCORDANCE = build_concordance_sql(
    expand_scopes(with_margin()), "scope, acquisition_channel", "margin"
)

MODEL_PARTIAL_LOSS = f"""
    SELECT scope, acquisition_channel, count(*) AS n_rows, sum(is_churned)::BIGINT AS n_events,
           avg(ln(risk_set) - margin) FILTER (is_churned = 1) AS loss,
           avg(ln(at_risk)) FILTER (is_churned = 1) AS constant_loss
    FROM (
        SELECT *, sum(exp(margin)) OVER later AS risk_set, count(*) OVER later AS at_risk
        FROM ({expand_scopes(with_margin())})
        WINDOW later AS (PARTITION BY scope, acquisition_channel ORDER BY tenure_days DESC))
    GROUP BY scope, acquisition_channel"""

MODEL_LOSS_BY_ROUND = f"""
    WITH RECURSIVE {build_tree_traversal_ctes()},
    staged AS (
        SELECT tree_no AS epoch, tenure_days, is_churned,
               sum(leaf_value) OVER (PARTITION BY user_id ORDER BY tree_no) AS margin
        FROM leaves JOIN scored USING (user_id))
    SELECT epoch, avg(ln(risk_set) - margin) FILTER (is_churned = 1) AS loss
    FROM (SELECT *, sum(exp(margin)) OVER (PARTITION BY epoch ORDER BY tenure_days DESC) AS risk_set FROM staged)
    GROUP BY epoch"""

MODEL_CALIBRATION = f"""
    WITH banded AS MATERIALIZED (
        SELECT *, (1 + 10 * (rank() OVER (ORDER BY margin) - 1) // count(*) OVER ())::INT AS band,
               (SELECT ifnull(max(hazard), 0) FROM ({BASELINE_BY_DAY}) WHERE day <= 90) AS baseline
        FROM ({with_margin()}))
    FROM (
        SELECT band, count(*) AS customers, avg(exp(margin)) AS mean_hazard,
               avg(1 - exp(-baseline * exp(margin))) AS predicted_churn
        FROM banded GROUP BY band)
    JOIN (
        SELECT band, 1 - min(survival) AS observed_churn
        FROM ({build_kaplan_meier_sql("FROM banded", "band")}) WHERE day <= 90 GROUP BY band) USING (band)"""
