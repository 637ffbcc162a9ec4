"""DuckDB SQL reference implementations of the scoring jobs, written for clarity."""

from churnspan.operators.alerts import CRITICAL, STABLE, WARNING, Tiers
from churnspan.plans.features_sql import FEATURE_MART, build_mart_sql
from churnspan.plans.preparation_sql import impute_velocity, unpivot_predictors
from churnspan.plans.scoring import PROPOSED_RULES, PROPOSED_SCORING
from churnspan.plans.survival_sql import (
    CHANNEL_CUMULATIVE_HAZARD,
    build_kaplan_meier_sql,
)


def build_tree_traversal_ctes(
    source: str = "mart_extract", mart: str = "mart_extract", key: str = "user_id"
) -> str:
    """Build CTEs that route the imputed rows (``scored``) from the root of each tree to a leaf (``leaves``)."""
    return f"""
    scored AS ({impute_velocity(source, mart)}),
    given AS ({unpivot_predictors("scored", key)}),
    walk AS (
        SELECT {key}, tree_no, node_no FROM scored, model_nodes WHERE node_no = 1
        UNION ALL
        SELECT {key}, tree_no, 2 * node_no + ifnull(if(given.feature IS NULL, 0, x) >= threshold, NOT missing_left)::INT
        FROM walk JOIN model_nodes USING (tree_no, node_no) LEFT JOIN given USING ({key}, feature)
        WHERE NOT is_leaf),
    leaves AS (SELECT {key}, tree_no, leaf_value FROM walk JOIN model_nodes USING (tree_no, node_no) WHERE is_leaf)"""


def with_margin(
    source: str = "mart_extract", mart: str = "mart_extract", key: str = "user_id"
) -> str:
    return f"""
    WITH RECURSIVE {build_tree_traversal_ctes(source, mart, key)}
    FROM scored JOIN (SELECT {key}, sum(leaf_value) AS margin FROM leaves GROUP BY {key}) USING ({key})"""


def with_tier(scores_sql: str, tiers: Tiers = Tiers()) -> str:
    return f"""
    SELECT *, CASE WHEN predicted_risk_score >= {tiers.critical_from} THEN '{CRITICAL}'
                   WHEN predicted_risk_score >= {tiers.warning_from} THEN '{WARNING}'
                   ELSE '{STABLE}' END AS alert_level
    FROM ({scores_sql})"""


def _alerts(mart: str, tiers: Tiers = Tiers()) -> str:
    scores_sql = f"""
        SELECT * EXCLUDE (margin), (exp(margin) - exp(min(margin) OVER ()))
            / nullif(exp(max(margin) OVER ()) - exp(min(margin) OVER ()), 0) AS predicted_risk_score
        FROM ({with_margin(mart, mart)})"""
    return with_tier(scores_sql, tiers)


def score_on_fixed_scale(source: str, key: str) -> str:
    return with_tier(
        f"""
    SELECT * EXCLUDE (margin, low, high), exp(margin) AS risk,
           if(high > low, least(greatest((exp(margin) - low) / (high - low), 0), 1), NULL) AS predicted_risk_score
    FROM ({with_margin(source, key=key)}),
         (SELECT exp(min(margin)) AS low, exp(max(margin)) AS high FROM ({with_margin()}))"""
    )


def expand_scopes(query: str) -> str:
    return f"""
    SELECT * REPLACE (if(scope = 'all', NULL, acquisition_channel) AS acquisition_channel)
    FROM (SELECT *, unnest(['all', 'channel']) AS scope FROM ({query}))"""


RISK_SCORES = f"SELECT user_id, margin, exp(margin) AS risk FROM ({with_margin()})"

BASELINE_BY_DAY = f"""
    SELECT day, sum(step) OVER (ORDER BY day) AS hazard
    FROM (
        SELECT tenure_days AS day, sum(is_churned) / sum(sum(exp(margin))) OVER (ORDER BY tenure_days DESC) AS step
        FROM ({with_margin()}) GROUP BY tenure_days)"""

MODEL_CHURN_FORECAST = f"""
    WITH baseline AS MATERIALIZED ({BASELINE_BY_DAY}),
    ahead AS (
        SELECT user_id, tenure_days, exp(margin) AS relative_hazard, later.day - today.day AS days_on,
               1 - exp(-exp(margin) * (later.hazard - today.hazard)) AS chance
        FROM ({with_margin()})
        JOIN baseline today ON today.day = tenure_days JOIN baseline later ON later.day >= tenure_days
        WHERE is_churned = 0)
    SELECT user_id, tenure_days, relative_hazard, max(chance) FILTER (days_on <= 30) AS churn_within_30,
           max(chance) FILTER (days_on <= 90) AS churn_within_90,
           min(days_on) FILTER (chance >= 0.5) AS median_days_left
    FROM ahead GROUP BY user_id, tenure_days, relative_hazard"""

ALERT_EXPORT = _alerts("mart_extract")

RAW_CUSTOMER_RESCORING = (
    f"WITH fresh_mart AS MATERIALIZED ({FEATURE_MART}) {_alerts('fresh_mart')}"
)

RULE_CHANGE_IMPACT = f"""
    WITH changed_mart AS MATERIALIZED ({build_mart_sql(rules=PROPOSED_RULES)})
    SELECT user_id, changed.* EXCLUDE (user_id, age, gender, acquisition_channel),
           usual.is_churned AS default_is_churned, usual.alert_level AS default_alert_level
    FROM ({_alerts("changed_mart", PROPOSED_SCORING.tiers)}) changed
    FULL JOIN ({RAW_CUSTOMER_RESCORING}) usual USING (user_id)"""

UPDATE_RESCORING = f"""
    ({score_on_fixed_scale("(SELECT DISTINCT * EXCLUDE (published_at, received_at) FROM mart_updates)", "update_id")})
    UNION ALL BY NAME ({score_on_fixed_scale("mart_extract", "user_id")})"""

_ON_MAP = (
    f"SELECT * FROM ({ALERT_EXPORT}) WHERE cart_add_velocity_mean BETWEEN 0 AND 180"
)

CRITICAL_ALERT_LIST = f"""
    SELECT user_id, row_number() OVER (ORDER BY predicted_risk_score DESC, user_id) AS priority,
           predicted_risk_score, acquisition_channel, tenure_days, is_churned
    FROM ({ALERT_EXPORT}) WHERE predicted_risk_score >= 0.75"""

SEGMENT_MAP = f"""
    SELECT user_id, cart_add_velocity_mean, context_switch_density_mean, alert_level,
           CASE alert_level WHEN '{CRITICAL}' THEN 3 WHEN '{WARNING}' THEN 2 ELSE 1 END AS draw_order
    FROM ({_ON_MAP})"""

SEGMENT_MAP_GRID = f"""
    SELECT floor(cart_add_velocity_mean / 5)::BIGINT AS velocity_cell,
           floor(context_switch_density_mean * 4)::BIGINT AS density_cell, count(*) AS customers,
           count(*) FILTER (alert_level = '{CRITICAL}') AS critical,
           count(*) FILTER (alert_level = '{WARNING}') AS warning,
           count(*) FILTER (alert_level = '{STABLE}') AS stable, avg(predicted_risk_score) AS mean_score
    FROM ({_ON_MAP}) GROUP BY velocity_cell, density_cell"""

SEGMENT_DRILLDOWN = f"""
    SELECT selection_id, user_id,
           row_number() OVER (PARTITION BY selection_id ORDER BY predicted_risk_score DESC, user_id) AS priority,
           predicted_risk_score
    FROM ({_ON_MAP}) JOIN map_selections
      ON (cart_add_velocity_mean < velocity_min OR cart_add_velocity_mean > velocity_max
          OR context_switch_density_mean < density_min OR context_switch_density_mean > density_max) IS NOT TRUE
    WHERE predicted_risk_score >= 0.75"""

ALERT_TIER_SUMMARY = f"""
    SELECT scope, acquisition_channel, alert_level, count(*) AS customers,
           count(*) FILTER (is_churned = 0) AS still_active,
           count(*) / sum(count(*)) OVER (PARTITION BY scope, acquisition_channel) AS share,
           avg(predicted_risk_score) AS mean_score
    FROM ({expand_scopes(ALERT_EXPORT)}) GROUP BY scope, acquisition_channel, alert_level"""

ALERT_TIER_SURVIVAL = f"""
    WITH alerts AS MATERIALIZED ({ALERT_EXPORT})
    SELECT * EXCLUDE (censored) FROM ({build_kaplan_meier_sql("FROM alerts", "alert_level")})"""

DASHBOARD_REFRESH = f"""
    SELECT 'critical_alert_list' AS extract_name, count(*) AS n_rows, count(*) AS n_customers
    FROM ({CRITICAL_ALERT_LIST})
    UNION ALL
    SELECT 'segment_map', count(*), count(*) FROM ({SEGMENT_MAP})
    UNION ALL
    SELECT 'channel_cumulative_hazard', count(*), (SELECT count(*) FROM mart_extract)
    FROM ({CHANNEL_CUMULATIVE_HAZARD})"""
