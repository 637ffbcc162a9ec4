"""Views of the alert table for the dashboard and the customer service team."""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from churnspan.operators.alerts import CRITICAL, LEVEL, SCORE, STABLE, WARNING
from churnspan.operators.skew import SkewProfile, with_row_number
from churnspan.schemas import CHANNEL, CHURNED, DENSITY, TENURE, VELOCITY
from churnspan.sources.storage import materialize

# Exclude the few very slow or negative velocities, as these outliers would distort the map's axis.
MAP_VELOCITIES = (0, 180)
VELOCITY_CELL = 5
DENSITY_CELL = 0.25

SCOPE = ("scope", CHANNEL)
OVERALL = ("all", None)


def explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with scope 'all' and a null channel, and once with scope 'channel'."""
    return df.withColumn("scope", explode(lit(["all", "channel"]))).withColumn(
        CHANNEL, when(col("scope") == "channel", col(CHANNEL))
    )


def rank_critical_customers(alerts: DataFrame) -> DataFrame:
    """Rank all critical customers by descending score."""
    critical = alerts.filter(col(LEVEL) == CRITICAL).select(
        "user_id", SCORE, CHANNEL, TENURE, CHURNED
    )
    return _with_priority(critical, []).select(
        "user_id", "priority", SCORE, CHANNEL, TENURE, CHURNED
    )


def filter_to_map_range(alerts: DataFrame) -> DataFrame:
    return alerts.filter(col(VELOCITY).between(*MAP_VELOCITIES))


def map_points(alerts: DataFrame) -> DataFrame:
    """Return one point per customer on the map. Plot by ascending ``draw_order`` to put critical points on top."""
    draw_order = array_position(lit([STABLE, WARNING, CRITICAL]), col(LEVEL)).cast(
        "int"
    )
    return filter_to_map_range(alerts).select(
        "user_id", VELOCITY, DENSITY, LEVEL, draw_order.alias("draw_order")
    )


def map_grid(alerts: DataFrame) -> DataFrame:
    """Aggregate the map into counts per grid cell, so the output size is independent of the customer count."""
    tiers = {"critical": CRITICAL, "warning": WARNING, "stable": STABLE}
    return (
        filter_to_map_range(alerts)
        .groupBy(
            _velocity_cell(VELOCITY).alias("velocity_cell"),
            floor(col(DENSITY) / DENSITY_CELL).alias("density_cell"),
        )
        .agg(
            count("*").alias("customers"),
            *(
                count_if(col(LEVEL) == label).alias(name)
                for name, label in tiers.items()
            ),
            avg(SCORE).alias("mean_score"),
        )
    )


def map_sample(alerts: DataFrame, per_tier: int = 2000, seed: int = 42) -> DataFrame:
    """Sample ``per_tier`` points uniformly from each tier, weighted by the number of customers each represents.

    The sample consists of the rows with the smallest random keys in each tier. Only candidates below a threshold
    are sorted (Meng 2013), and the threshold is doubled until there are enough of them.
    """
    random_key = xxhash64(lit(f"map-{seed}"), "user_id") / 2.0**64 + 0.5
    points = materialize(map_points(alerts).drop("draw_order"))
    tier_counts = dict(points.groupBy(LEVEL).count().collect())
    tier_size = lit(None).cast("bigint")
    for tier, size in tier_counts.items():
        tier_size = when(col(LEVEL) == tier, size).otherwise(tier_size)
    for attempt in itertools.count():
        candidates = points.filter(
            random_key * tier_size <= _shortlist_length(per_tier) * 2**attempt
        )
        candidate_counts = dict(candidates.groupBy(LEVEL).count().collect())
        if all(
            candidate_counts.get(tier, 0) >= min(size, per_tier)
            for tier, size in tier_counts.items()
        ):
            break
    return (
        candidates.withColumn(
            "place",
            row_number().over(Window.partitionBy(LEVEL).orderBy(random_key, "user_id")),
        )
        .filter(col("place") <= per_tier)
        .select(
            *points.columns, greatest(tier_size / per_tier, lit(1.0)).alias("weight")
        )
    )


def drilldown(alerts: DataFrame, selections: DataFrame) -> DataFrame:
    """Rank the critical customers inside each selected rectangle of the map by descending score.

    Each rectangle is exploded into the velocity cells it overlaps, which turns the range join into an equi-join.
    """
    upper_bound, lower_bound = (lit(float(bound)) for bound in reversed(MAP_VELOCITIES))
    first_cell = _velocity_cell("velocity_min")
    last_cell = _velocity_cell("velocity_max")
    selection_cells = (
        selections.withColumn("velocity_min", greatest("velocity_min", lower_bound))
        .withColumn("velocity_max", least("velocity_max", upper_bound))
        .filter("velocity_min <= velocity_max")
        .fillna({"density_min": -math.inf, "density_max": math.inf})
        .withColumn("cell", explode(sequence(first_cell, last_cell)))
    )
    critical = filter_to_map_range(alerts).filter(col(LEVEL) == CRITICAL)
    # All customers with an imputed velocity fall in the same cell, which can skew the join key.
    points = materialize(
        critical.select(
            "user_id", SCORE, VELOCITY, DENSITY, _velocity_cell(VELOCITY).alias("cell")
        )
    )
    selected = (
        SkewProfile.of(points, "cell")
        .join(points, selection_cells, "cell")
        .filter(
            f"{VELOCITY} BETWEEN velocity_min AND velocity_max AND {DENSITY} BETWEEN density_min AND density_max"
        )
        .select("selection_id", "user_id", SCORE)
    )
    return _with_priority(selected, ["selection_id"]).select(
        "selection_id", "user_id", "priority", SCORE
    )


def tier_summary(alerts: DataFrame) -> DataFrame:
    """Summarize customers by tier, both overall and per channel."""
    channel_totals = alerts.groupBy(CHANNEL, LEVEL).agg(
        count("*").alias("customers"),
        F.sum(CHURNED).alias("churned"),
        F.sum(SCORE).alias("score_sum"),
    )
    return (
        explode_scopes(channel_totals)
        .groupBy(*SCOPE, LEVEL)
        .agg(
            *(F.sum(name).alias(name) for name in ("customers", "churned", "score_sum"))
        )
        .select(
            *SCOPE,
            LEVEL,
            "customers",
            (col("customers") - col("churned")).alias("still_active"),
            (
                col("customers") / F.sum("customers").over(Window.partitionBy(*SCOPE))
            ).alias("share"),
            (col("score_sum") / col("customers")).alias("mean_score"),
        )
    )


def _shortlist_length(sample_size: int) -> float:
    return sample_size + 5 * math.sqrt(sample_size) + 25


def _velocity_cell(velocity_col: str) -> Column:
    return floor(col(velocity_col) / VELOCITY_CELL)


def _with_priority(customers: DataFrame, by: list[str]) -> DataFrame:
    # Ranking reads its input more than once, so materialize it to avoid recomputing the scores.
    scored = materialize(customers.withColumn("calm", -col(SCORE)))
    return with_row_number(scored, "priority", by, ["calm", "user_id"])
