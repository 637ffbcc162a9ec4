"""DuckDB reference queries for the preparation jobs, kept as simple as possible."""


def impute_velocity(source_table: str, mart_table: str) -> str:
    """Return SQL that imputes missing velocities in ``source_table`` with the median from ``mart_table``."""
    return f"""
    SELECT * REPLACE (
        ifnull(nullif(cart_add_velocity_mean, 999), (SELECT median(nullif(cart_add_velocity_mean, 999)) FROM {mart_table}))
        AS cart_add_velocity_mean)
    FROM {source_table}"""


def unpivot_predictors(source_table: str, key: str) -> str:
    """Return SQL with one row per ``key`` and numeric predictor, plus a row with value 1 per active category level."""
    return f"""
    SELECT {key},
           unnest(['age', 'cart_add_velocity_mean', 'context_switch_density_mean', 'session_interval_volatility_30d',
                   'midnight_purchase_ratio', 'cancel_return_rate_30d', 'first_day_burnout_ratio',
                   'gender_' || gender, 'acquisition_channel_' || acquisition_channel]) AS feature,
           unnest([age, cart_add_velocity_mean, context_switch_density_mean, session_interval_volatility_30d,
                   midnight_purchase_ratio, cancel_return_rate_30d, first_day_burnout_ratio, 1, 1]) AS x
    FROM {source_table}"""


PREDICTORS = f"""
    SELECT DISTINCT feature FROM ({unpivot_predictors("mart_extract", "user_id")}) WHERE feature IS NOT NULL
    EXCEPT
    SELECT unnest(['gender_' || min(gender), 'acquisition_channel_' || min(acquisition_channel)]) FROM mart_extract"""

MODEL_FRAME = f"""
    WITH levels AS (
        SELECT list_sort(list_distinct(list(gender)))[2:] AS genders,
               list_sort(list_distinct(list(acquisition_channel)))[2:] AS channels
        FROM mart_extract)
    SELECT mart.* EXCLUDE (gender, acquisition_channel, tenure_days, is_churned),
           [(g IS NOT DISTINCT FROM gender)::INT FOR g IN genders]
               || [(c IS NOT DISTINCT FROM acquisition_channel)::INT FOR c IN channels] AS indicators,
           tenure_days, is_churned, (tenure_days + 1) * (2 * is_churned - 1) AS signed_label
    FROM ({impute_velocity("mart_extract", "mart_extract")}) mart, levels"""

FEATURE_CORRELATIONS = f"""
    WITH mart AS ({impute_velocity("mart_extract", "mart_extract")}),
    dense AS (
        SELECT user_id, feature, if(given.user_id IS NULL, 0, x) AS x
        FROM (SELECT user_id, feature FROM mart, ({PREDICTORS}))
        LEFT JOIN ({unpivot_predictors("mart", "user_id")}) given USING (user_id, feature))
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
           nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS correlation
    FROM dense a JOIN dense b ON a.user_id = b.user_id AND a.feature < b.feature GROUP BY feature_a, feature_b"""
