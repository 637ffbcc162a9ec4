"""DuckDB SQL reference implementations of the survival jobs, written for clarity."""

from churnspan.plans.features_sql import CHURN_LABELS, PURCHASE_FEATURES

_BY_BURNOUT = "SELECT *, first_day_burnout_ratio = 1 AS is_burnout FROM mart_extract"

_MEASURED = """
    UNPIVOT (
        SELECT * EXCLUDE (gender, acquisition_channel)
            REPLACE (age::DOUBLE AS age, nullif(cart_add_velocity_mean, 999) AS cart_add_velocity_mean)
        FROM mart_extract)
    ON COLUMNS(* EXCLUDE (user_id, tenure_days, is_churned)) INTO NAME feature VALUE measure"""


def build_kaplan_meier_sql(customers: str, by: str, extra_days: str = "0") -> str:
    """Build a query for each group's Kaplan-Meier estimate at the observed tenures and at ``extra_days``."""
    return f"""
    SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY {by} ORDER BY day) AS survival
    FROM (
        SELECT {by}, day, (sum(sum(heads)) OVER (PARTITION BY {by} ORDER BY day DESC))::BIGINT AS at_risk,
               sum(is_churned)::BIGINT AS churned, sum(heads - is_churned)::BIGINT AS censored
        FROM (
            SELECT {by}, tenure_days AS day, 1 AS heads, is_churned FROM ({customers})
            UNION ALL
            SELECT {by}, {extra_days}, 0, 0 FROM (SELECT DISTINCT {by} FROM ({customers})))
        GROUP BY {by}, day)
    WHERE at_risk > 0"""


def build_concordance_sql(customers: str, by: str, risk: str) -> str:
    """Build a query for each group's concordance index, pairing each churner with everyone who survived longer."""
    return f"""
    SELECT *, (concordant + tied / 2) / nullif(comparable, 0) AS c_index
    FROM (
        WITH ranked AS (SELECT struct_pack({by}) AS team, {risk} AS risk, tenure_days, is_churned FROM ({customers})),
        counted AS (
            SELECT a.team, count(*) FILTER (a.risk > b.risk) AS concordant, count(*) FILTER (a.risk = b.risk) AS tied,
                   count(*) AS comparable
            FROM ranked a JOIN ranked b ON a.team IS NOT DISTINCT FROM b.team
            WHERE a.is_churned = 1 AND b.tenure_days - b.is_churned >= a.tenure_days GROUP BY a.team)
        SELECT unnest(teams.team), ifnull(concordant, 0) AS concordant, ifnull(tied, 0) AS tied,
               ifnull(comparable, 0) AS comparable
        FROM (SELECT DISTINCT team FROM ranked) teams
        LEFT JOIN counted ON teams.team IS NOT DISTINCT FROM counted.team)"""


def _build_logrank_sql(customers: str, by: str) -> str:
    """Build a log-rank test of ``in_group`` vs. the rest. The p-value integrates the normal PDF by Simpson's rule."""
    p_value_sql = """2 * 0.001 / 3 / sqrt(2 * pi()) * list_sum(list_transform(range(10001),
        lambda i: if(i IN (0, 10000), 1, 2 + 2 * (i % 2)) * exp(-pow(sqrt(chi2) + i * 0.001, 2) / 2)))"""
    return f"""
    SELECT *, pow(observed - expected, 2) / nullif(variance, 0) AS chi2, {p_value_sql} AS p_value
    FROM (
        SELECT {by}, max(n1)::BIGINT AS n_group, max(n - n1)::BIGINT AS n_rest, sum(d1)::BIGINT AS observed,
               sum(d * n1 / n) AS expected, sum(if(n = 1, 0, d * n1 / n * (1 - n1 / n) * (n - d) / (n - 1))) AS variance
        FROM (
            SELECT {by}, sum(is_churned) AS d, sum(is_churned * in_group::INT) AS d1,
                   sum(count(*)) OVER later AS n, sum(sum(in_group::INT)) OVER later AS n1
            FROM ({customers}) GROUP BY {by}, tenure_days
            WINDOW later AS (PARTITION BY {by} ORDER BY tenure_days DESC))
        GROUP BY {by})"""


BURNOUT_SURVIVAL_CURVES = f"""
    SELECT * EXCLUDE (w), if(survival IN (0, 1), survival, pow(survival, exp(w))) AS band_lower,
           if(survival IN (0, 1), survival, pow(survival, exp(-w))) AS band_upper
    FROM (
        SELECT *, 1.959963984540054 / abs(ln(nullif(survival, 0)))
            * sqrt(sum(churned / at_risk / nullif(at_risk - churned, 0)) OVER so_far) AS w
        FROM ({build_kaplan_meier_sql(_BY_BURNOUT, "is_burnout")})
        WINDOW so_far AS (PARTITION BY is_burnout ORDER BY day))"""

BURNOUT_LOGRANK_TEST = f"""
    SELECT n_group AS n_burnout, n_rest AS n_other, observed, expected, variance, chi2, p_value
    FROM ({_build_logrank_sql(f"SELECT *, 1 AS test, is_burnout AS in_group FROM ({_BY_BURNOUT})", "test")})"""

CHANNEL_CUMULATIVE_HAZARD = f"""
    SELECT acquisition_channel, day, at_risk, churned,
           sum(churned / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY day) AS cumulative_hazard
    FROM ({build_kaplan_meier_sql("FROM mart_extract", "acquisition_channel")})"""

_CHANNEL_PAIRS = """
    WITH channels AS (SELECT DISTINCT acquisition_channel AS channel FROM mart_extract)
    SELECT a.channel AS channel_a, b.channel AS channel_b, acquisition_channel = a.channel AS in_group,
           tenure_days, is_churned
    FROM channels a JOIN channels b ON a.channel < b.channel
    JOIN mart_extract ON acquisition_channel IN (a.channel, b.channel)"""

CHANNEL_PAIRWISE_LOGRANK = f"""
    SELECT * EXCLUDE (n_group, n_rest) FROM ({_build_logrank_sql(_CHANNEL_PAIRS, "channel_a, channel_b")})"""

_DECILE_SPLITS = f"""
    WITH measured AS ({_MEASURED}),
    placed AS (
        SELECT feature, measure, count(*) OVER (PARTITION BY feature ORDER BY measure) AS through,
               count(*) OVER (PARTITION BY feature) AS total, unnest(range(1, 10)) AS k
        FROM measured),
    cuts AS (
        SELECT DISTINCT feature, min(measure) AS cut FROM placed WHERE 10 * through >= k * total GROUP BY feature, k)
    SELECT *, measure >= cut AS in_group FROM measured JOIN cuts USING (feature)"""

FEATURE_LOGRANK_SCREEN = f"""
    SELECT feature, cut, n_group AS n_high, n_rest AS n_low, observed, expected, variance, chi2
    FROM ({_build_logrank_sql(_DECILE_SPLITS, "feature, cut")})"""

FEATURE_CONCORDANCE = f"""
    FROM (SELECT feature, count(*) AS n_rows FROM ({_MEASURED}) GROUP BY feature)
    JOIN ({build_concordance_sql(_MEASURED, "feature", "measure")}) USING (feature)"""

SEGMENT_LIFETIME_SUMMARY = f"""
    SELECT acquisition_channel, is_burnout, customers, churned,
           daily[31] AS survival_30, daily[91] AS survival_90, daily[366] AS survival_365,
           median_days, list_sum(daily[1:365]) AS expected_days_365
    FROM (
        SELECT *, list_transform(range(366),
            lambda t: list_min([step.survival FOR step IN steps IF step.day <= t])) AS daily
        FROM (
            SELECT acquisition_channel, is_burnout, max(at_risk) AS customers, sum(churned)::BIGINT AS churned,
                   min(day) FILTER (survival <= 0.5 + 1e-9) AS median_days, list(struct_pack(day, survival)) AS steps
            FROM ({build_kaplan_meier_sql(_BY_BURNOUT, "acquisition_channel, is_burnout")})
            GROUP BY acquisition_channel, is_burnout))"""

CHANNEL_SURVIVAL_FROM_ORDERS = build_kaplan_meier_sql(
    CHURN_LABELS, "acquisition_channel"
)

_BY_COHORT = f"SELECT *, date_trunc('month', first_purchase_date)::DATE AS cohort_month FROM ({CHURN_LABELS})"

MONTHLY_COHORT_SURVIVAL = f"""
    SELECT cohort_month, day, at_risk, survival
    FROM ({build_kaplan_meier_sql(_BY_COHORT, "cohort_month", "unnest(range(0, 36500, 30))")}) WHERE day % 30 = 0"""

_PAST_ONBOARDING = f"""
    SELECT *, first_day_burnout_ratio = 1 AS is_burnout
    FROM ({CHURN_LABELS}) JOIN ({PURCHASE_FEATURES}) USING (user_id) WHERE tenure_days > 30"""

LANDMARK_BURNOUT_SURVIVAL = f"""
    SELECT * EXCLUDE (censored) FROM ({build_kaplan_meier_sql(_PAST_ONBOARDING, "is_burnout")}) WHERE day > 0"""

CHANNEL_LIFETIME_VALUE = f"""
    WITH curve AS (
        SELECT *, lag(survival, 1, 1) OVER (PARTITION BY acquisition_channel ORDER BY day) AS reached
        FROM ({build_kaplan_meier_sql(CHURN_LABELS, "acquisition_channel", "unnest(range(365))")})),
    spending AS (
        SELECT acquisition_channel AS channel, created_at::DATE - first_purchase_date AS t, sum(sale_price) AS spend
        FROM (SELECT DISTINCT * FROM order_items) JOIN ({CHURN_LABELS}) USING (user_id)
        WHERE status NOT IN ('Cancelled', 'Returned') GROUP BY channel, t)
    SELECT acquisition_channel, max(at_risk) AS customers,
           ifnull(sum(reached * spend / at_risk) FILTER (day < 90), 0) AS value_90,
           ifnull(sum(reached * spend / at_risk) FILTER (day < 365), 0) AS value_365
    FROM curve LEFT JOIN spending ON channel IS NOT DISTINCT FROM acquisition_channel AND t = day
    GROUP BY acquisition_channel"""
