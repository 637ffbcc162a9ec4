"""Reference implementations of the feature jobs in DuckDB SQL, kept as simple as possible."""

from churnspan.operators.rules import DEFAULT_RULES, MartRules

_VALID = "user_id IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def build_shop_ctes(
    predicate: str = "true",
    windows: str = "30",
    rules: MartRules = DEFAULT_RULES,
    copies: str = "ALL",
) -> str:
    """Build the CTEs that derive ``labelled`` and ``features`` from the items and events matching ``predicate``."""
    has_churned = f"last_at::DATE + {rules.inactive_days} <= horizon_at::DATE"
    in_window = "created_at <= first_at + to_days(window_days)"
    if rules.lookback_days is not None:
        in_window += f" AND created_at >= first_at - to_days({rules.lookback_days})"
    return f"""
    items AS (SELECT {copies} * FROM order_items WHERE {predicate}),
    events AS (SELECT {copies} * FROM web_events WHERE {predicate}),
    buyers AS (
        SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at,
               (SELECT max(created_at) FROM items) AS horizon_at
        FROM items WHERE user_id IS NOT NULL AND status NOT IN {rules.undone_statuses} GROUP BY user_id),
    labelled AS (
        SELECT user_id, age, gender, traffic_source AS acquisition_channel,
               first_at::DATE AS first_purchase_date, last_at::DATE AS last_purchase_date,
               if({has_churned}, last_at, horizon_at)::DATE - first_at::DATE AS tenure_days,
               ({has_churned})::BIGINT AS is_churned
        FROM buyers JOIN shop_users ON id = user_id
        WHERE first_at::DATE + {rules.followup_days} <= horizon_at::DATE),
    spans AS (SELECT user_id, first_at, unnest([{windows}]) AS window_days FROM buyers),
    clicks AS (
        SELECT window_days, id, user_id, session_id, sequence_number, event_type, created_at,
               lead(event_type) OVER visit AS next_event_type,
               {seconds_between("created_at", "lead(created_at) OVER visit")} AS seconds_to_next
        FROM events JOIN spans USING (user_id)
        WHERE {in_window}
        WINDOW visit AS (PARTITION BY window_days, session_id ORDER BY sequence_number, id)),
    visits AS (
        SELECT window_days, user_id, session_id, min(created_at) AS session_start, count(*) AS n_events,
               count(*) / ({seconds_between("min(created_at)", "max(created_at)")} / 60 + 1) AS density,
               avg(seconds_to_next) FILTER (event_type = 'product' AND next_event_type = 'cart') AS cart_velocity
        FROM clicks GROUP BY window_days, user_id, session_id),
    spaced_visits AS (
        SELECT *, row_number() OVER history AS session_no,
               {seconds_between("lag(session_start) OVER history", "session_start")} // 3600 AS hours_since_last
        FROM visits WINDOW history AS (PARTITION BY window_days, user_id ORDER BY session_start, session_id)),
    browsing AS (
        SELECT window_days, user_id, count(*) AS n_sessions, avg(cart_velocity) AS velocity,
               avg(density) AS density, stddev_samp(hours_since_last) AS volatility
        FROM spaced_visits GROUP BY window_days, user_id),
    buying AS (
        SELECT window_days, user_id, count(*) AS n_items,
               count(*) FILTER (hour(created_at) IN {rules.night_hours}) AS at_night,
               count(*) FILTER (status IN {rules.undone_statuses}) AS undone,
               sum(sale_price) FILTER (created_at < first_at + to_hours({rules.first_day_hours})) AS early_spend,
               sum(sale_price) AS spend
        FROM items JOIN spans USING (user_id)
        WHERE {in_window} GROUP BY window_days, user_id),
    features AS (
        SELECT user_id, window_days, n_sessions, n_items,
               ifnull(velocity, 999) AS cart_add_velocity_mean,
               ifnull(density, 0) AS context_switch_density_mean,
               ifnull(volatility, 0) AS session_interval_volatility_30d,
               at_night / n_items AS midnight_purchase_ratio,
               undone / n_items AS cancel_return_rate_30d,
               ifnull(early_spend / nullif(spend, 0), 0) AS first_day_burnout_ratio
        FROM buying LEFT JOIN browsing USING (window_days, user_id)),
    rounded AS (
        SELECT user_id, n_sessions, n_items,
               round(round(COLUMNS('velocity|density|volatility')::DECIMAL(30, 10), 2)::DOUBLE, 2),
               round(round(COLUMNS('midnight|cancel|burnout')::DECIMAL(30, 10), 3)::DOUBLE, 3)
        FROM features)"""


def build_mart_sql(predicate: str = "true", rules: MartRules = DEFAULT_RULES) -> str:
    return f"""
    WITH {build_shop_ctes(predicate, rules=rules)}
    SELECT user_id, age, gender, acquisition_channel, rounded.* EXCLUDE (user_id, n_sessions, n_items),
           tenure_days, is_churned
    FROM labelled JOIN rounded USING (user_id)"""


FEATURE_MART = build_mart_sql()

FEATURE_MART_INCREMENTAL = f"""
    SELECT now.*, earlier.tenure_days AS previous_tenure_days, earlier.is_churned AS previous_is_churned
    FROM ({FEATURE_MART}) now
    LEFT JOIN ({build_mart_sql("received_at < (SELECT max(received_at) FROM order_items) - INTERVAL 30 DAY")}) earlier
    USING (user_id)"""

USER_LIFECYCLE = f"""
    WITH {build_shop_ctes()}
    SELECT user_id, first_at AS first_purchase_time, last_at AS last_purchase_time, horizon_at AS horizon_time
    FROM buyers"""

CHURN_LABELS = f"WITH {build_shop_ctes()} FROM labelled"

ONBOARDING_CLICKSTREAM = (
    f"WITH {build_shop_ctes()} SELECT * EXCLUDE (window_days) FROM clicks"
)

SESSION_METRICS = f"WITH {build_shop_ctes()} SELECT * EXCLUDE (window_days) FROM visits"

SESSION_GAPS = f"""
    WITH {build_shop_ctes()}
    SELECT user_id, session_id, session_start, session_no, hours_since_last FROM spaced_visits"""

USER_BEHAVIOR_FEATURES = f"""
    WITH {build_shop_ctes()}
    SELECT user_id, n_sessions, COLUMNS('velocity|density|volatility') FROM rounded WHERE n_sessions > 0"""

PURCHASE_FEATURES = f"WITH {build_shop_ctes()} SELECT user_id, n_items, COLUMNS('midnight|cancel|burnout') FROM rounded"

ONBOARDING_WINDOW_SENSITIVITY = f"""
    WITH {build_shop_ctes(windows="7, 14, 30, 60")} SELECT * EXCLUDE (n_sessions, n_items) FROM features"""

ORDER_LEVEL_PURCHASE_FEATURES = f"""
    WITH {build_shop_ctes()},
    baskets AS (
        SELECT user_id, order_id, min(created_at) AS placed_at,
               count(*) FILTER (status IN ('Cancelled', 'Returned')) AS undone,
               sum(sale_price) FILTER (created_at <= first_at + INTERVAL 24 HOUR) AS early_spend,
               sum(sale_price) AS spend
        FROM (SELECT DISTINCT * FROM items) JOIN buyers USING (user_id)
        WHERE created_at BETWEEN first_at AND first_at + INTERVAL 720 HOUR GROUP BY user_id, order_id)
    SELECT user_id, count(*) AS n_orders, avg((hour(placed_at) < 5)::INT) AS midnight_order_ratio,
           avg((undone > 0)::INT) AS cancel_return_order_rate,
           ifnull(sum(early_spend) / nullif(sum(spend), 0), 0) AS first_day_spend_ratio
    FROM baskets GROUP BY user_id"""

FOLLOWUP_SCHEDULE = f"""
    WITH {build_shop_ctes()},
    contacts AS (
        SELECT user_id, first_purchase_date, unnest([3, 7]) AS day_offset
        FROM labelled JOIN rounded USING (user_id) WHERE first_day_burnout_ratio = 1)
    SELECT user_id, day_offset, first_purchase_date + day_offset AS contact_date FROM contacts"""

COHORT_ATTRITION = f"""
    WITH {build_shop_ctes()},
    kept AS (SELECT user_id, n_sessions FROM labelled JOIN rounded USING (user_id))
    SELECT traffic_source AS acquisition_channel, count(*) AS accounts,
           count(*) FILTER (id IN (SELECT user_id FROM items)) AS with_item,
           count(*) FILTER (id IN (SELECT user_id FROM buyers)) AS with_valid_item,
           count(user_id) AS in_mart,
           count(*) FILTER (n_sessions >= 1) AS with_session,
           count(*) FILTER (n_sessions >= 3) AS with_three_sessions
    FROM shop_users LEFT JOIN kept ON id = user_id GROUP BY traffic_source"""

CHURN_LABELS_BACKFILL = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of_date
        FROM order_items),
    known AS (
        SELECT as_of_date, user_id, min(created_at)::DATE AS first_on, max(created_at)::DATE AS last_on
        FROM order_items JOIN days ON created_at::DATE <= as_of_date
        WHERE {_VALID} AND as_of_date = last_day(as_of_date) GROUP BY as_of_date, user_id)
    SELECT as_of_date, user_id, if(last_on + 90 <= as_of_date, last_on, as_of_date) - first_on AS tenure_days,
           (last_on + 90 <= as_of_date)::BIGINT AS is_churned
    FROM known WHERE first_on + 90 <= as_of_date"""

CHURN_THRESHOLD_SENSITIVITY = f"""
    WITH paused AS (
        SELECT user_id, created_at::DATE AS bought_on,
               created_at::DATE - lag(created_at::DATE) OVER (PARTITION BY user_id ORDER BY created_at) AS pause
        FROM order_items WHERE {_VALID}),
    buyers AS (
        SELECT min(bought_on) AS first_on, max(bought_on) AS last_on, max(pause) AS pause,
               (SELECT max(created_at)::DATE FROM order_items) AS today
        FROM paused GROUP BY user_id)
    SELECT k AS inactive_days, count(first_on) AS eligible, count(*) FILTER (last_on + k <= today) AS churned,
           avg((last_on + k <= today)::INT) AS churn_rate,
           avg(if(last_on + k <= today, last_on, today) - first_on) AS mean_tenure_days,
           count(*) FILTER (pause > k) AS came_back
    FROM (SELECT unnest([30, 60, 90, 120, 180]) AS k) LEFT JOIN buyers ON today - first_on >= k GROUP BY k"""

_DISTINCT_SESSIONS = f"""
    steps AS (
        SELECT *, lead(event_type) OVER visit AS next_type,
               {seconds_between("created_at", "lead(created_at) OVER visit")} AS delay
        FROM (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
        WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY sequence_number, id)),
    visits AS (
        SELECT user_id, session_id, min(created_at) AS session_start,
               count(*) / ({seconds_between("min(created_at)", "max(created_at)")} / 60 + 1) AS density,
               avg(delay) FILTER (event_type = 'product' AND next_type = 'cart') AS velocity
        FROM steps GROUP BY user_id, session_id)"""

SESSION_DENSITY_SURGES = f"""
    WITH {_DISTINCT_SESSIONS}
    SELECT user_id, session_id, session_start, density,
           count(*) OVER earlier AS earlier_sessions, avg(density) OVER earlier AS usual_density
    FROM visits
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY session_start, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY earlier_sessions >= 3 AND density > 2 * usual_density + 1e-9"""

MONTHLY_SESSION_VALUES = f"""
    WITH {_DISTINCT_SESSIONS}
    SELECT date_trunc('month', session_start)::DATE AS session_month, count(DISTINCT user_id) AS n_users,
           list(density) AS densities, list(velocity) FILTER (velocity IS NOT NULL) AS velocities
    FROM visits GROUP BY session_month"""

_DELIVERY_CHECKS = {
    "no_user": "user_id IS NULL",
    "unknown_user": "user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users)",
    "late": "received_at > created_at + INTERVAL 2 HOUR",
}
_CHECKS = {
    "shop_users": {
        "null_attribute": "age IS NULL OR gender IS NULL OR traffic_source IS NULL"
    },
    "order_items": {
        **_DELIVERY_CHECKS,
        "null_status": "status IS NULL",
        "null_price": "sale_price IS NULL",
    },
    "web_events": {
        **_DELIVERY_CHECKS,
        "null_time": "created_at IS NULL",
        "null_type": "event_type IS NULL",
        "shared_session": """session_id IN (
            SELECT session_id FROM web_events GROUP BY session_id HAVING count(DISTINCT user_id) > 1)""",
        "sequence_clash": """EXISTS (
            FROM web_events other WHERE other.session_id = checked.session_id
            AND other.sequence_number = checked.sequence_number AND other.id <> checked.id)""",
    },
}

SOURCE_VALIDATION = " UNION ALL ".join(
    [
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS n_rows FROM {table} checked WHERE {predicate}"
        for table, checks in _CHECKS.items()
        for name, predicate in {"total": "true", **checks}.items()
    ]
    + [
        f"SELECT '{table}', 'repeated', count(*) - count(DISTINCT id) FROM {table}"
        for table in _CHECKS
    ]
)
