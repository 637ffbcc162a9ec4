"""The customer mart: attributes, six onboarding features and a right-censored churn label."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from churnspan.functions.numeric import round_half_away
from churnspan.operators import lifecycle, purchases, sessions
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.operators.skew import SkewProfile
from churnspan.schemas import (
    BEHAVIOUR_FEATURES,
    DENSITY,
    FEATURES,
    MART,
    MISSING_VELOCITY,
    PURCHASE_FEATURES,
    VELOCITY,
    VOLATILITY,
)
from churnspan.sources.storage import materialize
from churnspan.sources.tables import ShopTables

_DECIMAL_PLACES = dict.fromkeys(BEHAVIOUR_FEATURES, 2) | dict.fromkeys(
    PURCHASE_FEATURES, 3
)
_NO_SESSION_DEFAULTS = {VELOCITY: MISSING_VELOCITY, DENSITY: 0.0, VOLATILITY: 0.0}


def onboarding_clicks(
    events: DataFrame,
    buyers: DataFrame,
    skew: SkewProfile,
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Return page events within each buyer's onboarding window, dropping the wide columns."""
    first_purchases = buyers.select("user_id", "first_purchase_time")
    return lifecycle.filter_to_onboarding(
        events.select(*sessions.CLICK_COLUMNS), first_purchases, skew, rules
    )


def round_features(df: DataFrame) -> DataFrame:
    """Round the feature columns present in ``df`` to the mart's precision."""
    return df.withColumns(
        {
            name: round_half_away(name, decimals)
            for name, decimals in _DECIMAL_PLACES.items()
            if name in df.columns
        }
    )


def customer_features(
    users: DataFrame, purchase_features: DataFrame, behaviour_features: DataFrame
) -> DataFrame:
    """Return attributes, first and last purchase times, and the six rounded features for buyers with an account."""
    customers = lifecycle.user_attributes(users).join(purchase_features, "user_id")
    return round_features(
        customers.join(behaviour_features, "user_id", "left").fillna(
            _NO_SESSION_DEFAULTS
        )
    )


def labelled_mart(
    customers: DataFrame, as_of: Column, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    return lifecycle.with_churn_label(
        customers, as_of, rules.inactive_days, rules.followup_days
    ).select(*MART.names)


def build_mart(shop: ShopTables, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Build one row per account whose first purchase is at least ``rules.followup_days`` before observation ends."""
    buyers = materialize(lifecycle.user_lifecycle(shop.items, rules))
    skew = sessions.profile_event_skew(shop.events)
    session_metrics = sessions.compute_session_metrics(
        onboarding_clicks(shop.events, buyers, skew, rules),
        sessions.build_click_window(skew),
    )
    behaviour_features = sessions.compute_behaviour_features(
        session_metrics, sessions.build_user_session_window(skew)
    )
    onboarding_items = lifecycle.filter_to_onboarding(
        shop.items, buyers, SkewProfile.of(shop.items, "user_id"), rules
    )
    customers = customer_features(
        shop.users,
        purchases.purchase_features(onboarding_items, rules=rules),
        behaviour_features,
    )
    return labelled_mart(customers, lifecycle.observation_end(shop.items), rules)


def customers_with_purchase_features(users: DataFrame, items: DataFrame) -> DataFrame:
    """Return the mart's customers without behaviour features, which avoids scanning page events."""
    purchase_features = purchases.purchase_features(purchases.onboarding_items(items))
    return round_features(
        lifecycle.labelled_customers(
            users, purchase_features, lifecycle.observation_end(items)
        )
    )


def features_by_window(
    items: DataFrame, events: DataFrame, windows: Sequence[int] = (7, 14, 30, 60)
) -> DataFrame:
    """Compute the six unrounded features per buyer and onboarding window length.

    Events are shuffled by session once, then exploded into the onboarding windows that contain them.
    """
    group_cols = ["window_days"]
    rules = replace(DEFAULT_RULES, window_days=max(windows))
    buyers = materialize(lifecycle.user_lifecycle(items))
    skew = sessions.profile_event_skew(events)
    click_window = sessions.build_click_window(skew)
    with_counts = sessions.count_duplicates(
        onboarding_clicks(events, buyers, skew, rules), click_window
    )
    clicks = click_window.distribute(with_counts, skew.n_rows * len(windows))
    session_metrics = sessions.compute_session_metrics(
        lifecycle.explode_windows(clicks, windows), click_window, group_cols
    )
    behaviour_features = sessions.compute_behaviour_features(
        session_metrics, sessions.build_user_session_window(skew), group_cols
    )
    onboarding_items = lifecycle.filter_to_onboarding(
        items, buyers, SkewProfile.of(items, "user_id"), rules
    )
    return (
        purchases.purchase_features(
            lifecycle.explode_windows(onboarding_items, windows), group_cols
        )
        .join(behaviour_features, ["user_id", *group_cols], "left")
        .fillna(_NO_SESSION_DEFAULTS)
        .select("user_id", *group_cols, *FEATURES)
    )
