"""DuckDB reference queries for each streaming job's output after it has processed all of its input."""

from churnspan.plans.features_sql import seconds_between, build_shop_ctes
from churnspan.plans.runs_sql import CHECKED_LINES
from churnspan.plans.scoring_sql import ALERT_EXPORT, score_on_fixed_scale

_VALID_ITEMS = "FROM order_items WHERE user_id IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')"

_TIMELY_EVENTS = """
    SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND received_at <= created_at + INTERVAL 2 HOUR"""

STREAM_ALERTS = f"""
    SELECT update_id, user_id, published_at, predicted_risk_score, alert_level
    FROM ({score_on_fixed_scale("(SELECT DISTINCT * FROM mart_updates)", "update_id")})"""

STREAM_ONBOARDING_ALERTS = f"""
    WITH {build_shop_ctes(copies="DISTINCT")},
    customers AS MATERIALIZED (
        SELECT user_id, first_at AS first_purchase_time, age, gender, traffic_source AS acquisition_channel,
               rounded.* EXCLUDE (user_id, n_sessions, n_items)
        FROM buyers JOIN rounded USING (user_id) JOIN shop_users ON id = user_id)
    SELECT * EXCLUDE (age, gender, acquisition_channel, risk) FROM ({score_on_fixed_scale("customers", "user_id")})"""

_VERSIONS = f"""
    SELECT user_id, update_id, published_at, predicted_risk_score, alert_level FROM ({STREAM_ALERTS})
    UNION ALL
    SELECT user_id, NULL, NULL, predicted_risk_score, alert_level FROM ({ALERT_EXPORT})"""

STREAM_ALERT_UPSERT = f"""
    FROM ({_VERSIONS})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1"""

STREAM_CRITICAL_ENTRIES = f"""
    SELECT update_id, user_id, published_at,
           lag(predicted_risk_score) OVER (PARTITION BY user_id ORDER BY published_at NULLS FIRST, update_id)
               AS previous_score,
           predicted_risk_score
    FROM ({_VERSIONS})
    QUALIFY update_id IS NOT NULL AND predicted_risk_score >= 0.75 AND ifnull(previous_score, 0) < 0.75"""

STREAM_SESSION_OVERLOAD = f"""
    WITH paused AS (
        SELECT *, created_at > lag(created_at) OVER by_time + INTERVAL 30 MINUTE AS after_pause
        FROM ({_TIMELY_EVENTS}) WINDOW by_time AS (PARTITION BY user_id, session_id ORDER BY created_at)),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id, session_id ORDER BY created_at) AS burst
        FROM paused),
    stepped AS (
        SELECT *, lead(event_type) OVER by_place AS next_type,
               {seconds_between("created_at", "lead(created_at) OVER by_place")} AS delay
        FROM numbered WINDOW by_place AS (PARTITION BY user_id, session_id, burst ORDER BY sequence_number, id))
    SELECT user_id, session_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS n_events,
           n_events / ({seconds_between("burst_start", "burst_end")} / 60 + 1) AS density,
           avg(delay) FILTER (event_type = 'product' AND next_type = 'cart') AS cart_velocity,
           density >= 4 AS is_dense, (cart_velocity BETWEEN 0 AND 5) IS TRUE AS is_hasty
    FROM stepped GROUP BY user_id, session_id, burst HAVING is_dense OR is_hasty"""

STREAM_FAST_CART_ADDS = f"""
    WITH clicks AS ({_TIMELY_EVENTS})
    SELECT viewed.id AS product_event_id, added.id AS cart_event_id, user_id, session_id, added.created_at AS cart_time,
           (epoch_us(added.created_at) - epoch_us(viewed.created_at)) / 1e6 AS delay_seconds
    FROM clicks viewed JOIN clicks added USING (user_id, session_id)
    WHERE viewed.event_type = 'product' AND added.event_type = 'cart'
      AND added.sequence_number = viewed.sequence_number + 1 AND delay_seconds BETWEEN 0 AND 5"""

STREAM_USER_LIFECYCLE = f"""
    SELECT user_id, min(created_at) AS first_purchase_time, max(created_at) AS last_purchase_time,
           count(DISTINCT id) AS valid_items
    {_VALID_ITEMS} GROUP BY user_id"""

STREAM_CHURN_LAPSES = f"""
    SELECT user_id, last_purchase_date, last_purchase_date + 90 AS churn_date,
           lead(last_purchase_date) OVER (PARTITION BY user_id ORDER BY last_purchase_date) AS return_date
    FROM (SELECT DISTINCT user_id, created_at::DATE AS last_purchase_date {_VALID_ITEMS})
    QUALIFY churn_date <= (SELECT max(created_at)::DATE FROM order_items) AND (return_date <= churn_date) IS NOT TRUE"""

STREAM_FOLLOWUP_TRIGGERS = f"""
    WITH planned AS (
        SELECT user_id, min(created_at) AS first_at, unnest([3, 7]) AS day_offset {_VALID_ITEMS} GROUP BY user_id)
    SELECT user_id, day_offset, first_at + to_days(day_offset) AS due_at,
           sum(sale_price) FILTER (created_at < first_at + INTERVAL 25 HOUR) AS first_day_spend
    FROM planned JOIN (SELECT DISTINCT * FROM order_items) USING (user_id)
    GROUP BY user_id, day_offset, first_at
    HAVING first_day_spend > 0 AND due_at <= (SELECT max(created_at) FROM order_items) AND 0 = count(*) FILTER (
        sale_price > 0 AND created_at BETWEEN first_at + INTERVAL 25 HOUR AND first_at + to_days(day_offset))"""

STREAM_EVENT_LANDING = """
    SELECT created_at::DATE AS event_date, count(*) AS n_events,
           count(*) FILTER (received_at > created_at + INTERVAL 2 HOUR) AS n_late,
           count(*) - count(user_id) AS n_anonymous, count(DISTINCT session_id) AS n_sessions
    FROM (SELECT DISTINCT * FROM web_events) GROUP BY event_date"""

STREAM_MART_CSV_INTAKE = f"""
    SELECT file_name, count(*) FILTER (is_good) AS loaded, count(*) FILTER (is_record AND NOT is_good) AS rejected,
           count(*) FILTER (is_good AND is_churned = 1) AS churned,
           count(*) FILTER (is_good AND cart_add_velocity_mean = 999) AS missing_velocity
    FROM ({CHECKED_LINES}) GROUP BY file_name"""
