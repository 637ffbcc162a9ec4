"""Aggregate page events into sessions, and sessions into per-customer behaviour features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    stddev_samp,
    to_date,
    trunc,
    try_divide,
)

from churnspan.functions.timing import (
    hours_interval,
    whole_hours_between,
    whole_seconds_between,
)
from churnspan.operators.skew import SkewProfile, SlicedWindow, repeat_rows
from churnspan.schemas import DENSITY, MISSING_VELOCITY, VELOCITY, VOLATILITY

# Start and end event types for measuring time to cart. Matching is exact.
PRODUCT_EVENT = "product"
CART_EVENT = "cart"

LATE_AFTER_HOURS = 2
CLICK_COLUMNS = (
    "id",
    "user_id",
    "session_id",
    "sequence_number",
    "event_type",
    "created_at",
)
CLICK_ORDER = ("sequence_number", "id")
SESSION_KEYS = ("user_id", "session_id")


def profile_event_skew(events: DataFrame) -> SkewProfile:
    """Build a skew profile from a single sample, shared by all joins and windows over events and sessions."""
    return SkewProfile.of(events, *SESSION_KEYS, *CLICK_ORDER, "created_at")


def is_late() -> Column:
    """Check whether a row's arrival delay exceeds the allowed lateness of streaming jobs."""
    return col("received_at") > col("created_at") + hours_interval(LATE_AFTER_HOURS)


def filter_signed_in_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user ID and timestamp."""
    return events.filter("user_id IS NOT NULL AND created_at IS NOT NULL")


def build_click_window(skew: SkewProfile) -> SlicedWindow:
    """Build the window that orders clicks across a whole session, even if the user ID changes mid-session."""
    return skew.window(["session_id"], CLICK_ORDER)


def build_user_session_window(skew: SkewProfile) -> SlicedWindow:
    """Build the window that orders each user's sessions by start time."""
    return skew.renamed("created_at", "session_start").window(
        ["user_id"], ["session_start", "session_id"]
    )


def count_duplicates(clicks: DataFrame, window: SlicedWindow) -> DataFrame:
    """Add ``copies``, the number of input rows that each output row represents.

    An event with too many duplicates for one task is pre-aggregated into a single row before the shuffle.
    """
    if "copies" in clicks.columns:
        return clicks
    clicks = window.stored(clicks)
    unaggregated = clicks.withColumn("copies", lit(1).cast("bigint"))
    if window.is_heavy_tie is None:
        return unaggregated
    aggregated = (
        clicks.filter(window.is_heavy_tie)
        .groupBy(*clicks.columns)
        .agg(count("*").alias("copies"))
    )
    return unaggregated.filter(~window.is_heavy_tie).unionByName(aggregated)


def build_clickstream(clicks: DataFrame, window: SlicedWindow) -> DataFrame:
    """Return each click with the next click's type and the whole seconds until it. Duplicates count as clicks."""
    with_next = _with_next_click(clicks.select(*CLICK_COLUMNS), window)
    if window.is_heavy_tie is not None:
        with_next = repeat_rows(with_next, "copies", "copy_no").withColumns(
            {
                "next_event_type": expr(
                    "if(copy_no < copies, event_type, next_event_type)"
                ),
                "seconds_to_next": expr("if(copy_no < copies, 0, seconds_to_next)"),
            }
        )
    return with_next.select(*CLICK_COLUMNS, "next_event_type", "seconds_to_next")


def compute_session_metrics(
    clicks: DataFrame,
    window: SlicedWindow,
    group_cols: Sequence[str] = (),
    copies_count: bool = True,
) -> DataFrame:
    """Compute start and end times, event density and mean product-to-cart seconds per user and session.

    Duplicate events are adjacent in the window, so deduplication (``copies_count=False``) needs no extra shuffle.
    """
    count_expr = (
        "sum(copies)" if copies_count else "count_if(next_id IS DISTINCT FROM id)"
    )
    is_product_to_cart = (
        f"event_type = '{PRODUCT_EVENT}' AND next_event_type = '{CART_EVENT}'"
    )
    return (
        _with_next_click(clicks, window, group_cols)
        .groupBy(*dict.fromkeys([*SESSION_KEYS, *window.keys, *group_cols]))
        .agg(
            *_session_bounds(),
            expr(count_expr).alias("n_events"),
            expr(f"avg(seconds_to_next) FILTER (WHERE {is_product_to_cart})").alias(
                "cart_velocity"
            ),
        )
        .withColumn("density", _event_density())
    )


def get_session_starts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(*SESSION_KEYS).agg(F.min("created_at").alias("session_start"))


def with_session_gap(
    sessions: DataFrame, window: SlicedWindow, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the whole hours from the start of the user's previous session to the start of this one."""
    return (
        window.lag(sessions, {"previous_start": "session_start"}, group_cols)
        .withColumn(
            "hours_since_last", whole_hours_between("previous_start", "session_start")
        )
        .drop("previous_start")
    )


def compute_behaviour_features(
    sessions: DataFrame, window: SlicedWindow, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded cart velocity, event density and session gap volatility per user.

    Sessions are weighted equally.
    """
    session_metrics = sessions.select(
        *SESSION_KEYS, *group_cols, "session_start", "density", "cart_velocity"
    )
    return (
        with_session_gap(session_metrics, window, group_cols)
        .groupBy("user_id", *group_cols)
        .agg(
            count("*").alias("n_sessions"),
            coalesce(avg("cart_velocity"), lit(MISSING_VELOCITY)).alias(VELOCITY),
            avg("density").alias(DENSITY),
            coalesce(stddev_samp("hours_since_last"), lit(0.0)).alias(VOLATILITY),
        )
    )


def detect_density_surges(
    events: DataFrame, factor: float = 2.0, min_history: int = 3
) -> DataFrame:
    """Return sessions whose event density exceeds ``factor`` times the mean of the user's earlier sessions."""
    sessions = (
        filter_signed_in_events(events)
        .groupBy(*SESSION_KEYS)
        .agg(*_session_bounds(), count_distinct("id").alias("n_events"))
        .withColumn("density", _event_density())
    )
    history = {"earlier_sessions": lit(1), "earlier_density": col("density")}
    return (
        build_user_session_window(profile_event_skew(events))
        .sums_before(sessions, history)
        .withColumn("usual_density", try_divide("earlier_density", "earlier_sessions"))
        # The epsilon excludes sessions exactly at the threshold despite floating-point error in the running sum.
        .filter(
            f"earlier_sessions >= {min_history} AND density > {factor}D * usual_density + 1e-9"
        )
        .select(
            *SESSION_KEYS,
            "session_start",
            "density",
            "earlier_sessions",
            "usual_density",
        )
    )


def compute_monthly_thresholds(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate monthly outlier thresholds for session density (p99) and cart velocity (p5) using mergeable sketches."""
    window = profile_event_skew(events).window(SESSION_KEYS, CLICK_ORDER)
    sessions = compute_session_metrics(
        filter_signed_in_events(events).select(*CLICK_COLUMNS),
        window,
        copies_count=False,
    )
    return sessions.groupBy(
        trunc(to_date("session_start"), "month").alias("session_month")
    ).agg(
        count("*").alias("n_sessions"),
        hll_sketch_estimate(hll_sketch_agg("user_id", 15)).alias("n_users"),
        percentile_approx("density", 0.99, accuracy).alias("density_p99"),
        percentile_approx("cart_velocity", 0.05, accuracy).alias("velocity_p05"),
    )


def _with_next_click(
    clicks: DataFrame, window: SlicedWindow, group_cols: Sequence[str] = ()
) -> DataFrame:
    lead_cols = {
        "next_id": "id",
        "next_event_type": "event_type",
        "next_time": "created_at",
    }
    with_next = window.lead(count_duplicates(clicks, window), lead_cols, group_cols)
    return with_next.withColumn(
        "seconds_to_next", whole_seconds_between("created_at", "next_time")
    )


def _session_bounds() -> list[Column]:
    return [
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
    ]


def _event_density() -> Column:
    """Return events per minute, adding one minute to the duration so a single-event session has density 1."""
    return col("n_events") / (
        whole_seconds_between("session_start", "session_end") / 60 + 1
    )
