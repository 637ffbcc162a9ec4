"""Min-max scale predicted risks to scores between 0 and 1, and map the scores to alert tiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from churnspan.operators.boosting.ensemble import TreeModel
from churnspan.operators.encoding import MartEncoding, fill_velocity, velocity_median
from churnspan.schemas import DOUBLE, schema
from churnspan.sources.storage import materialize
from churnspan.sources.tables import create_small_df, write_report

SCORE = "predicted_risk_score"
LEVEL = "alert_level"

# Tier labels as displayed on dashboards.
CRITICAL = "🚨 CRITICAL (High Churn Risk)"
WARNING = "⚠️ WARNING (Medium Risk)"
STABLE = "✅ STABLE (Low Risk)"

_RISK_RANGE_SCHEMA = schema(least_risk=DOUBLE, greatest_risk=DOUBLE)


@dataclass(frozen=True)
class Tiers:
    """Minimum scores (inclusive) for the critical and warning tiers."""

    critical_from: float = 0.75
    warning_from: float = 0.40

    def __post_init__(self):
        if not 0 <= self.warning_from <= self.critical_from <= 1:
            raise ValueError(f"Tier limits out of range: {self}")

    def level(self, score: Column) -> Column:
        """Map a score to its alert tier. Null scores map to the stable tier."""
        return (
            when(score >= self.critical_from, CRITICAL)
            .when(score >= self.warning_from, WARNING)
            .otherwise(STABLE)
        )


def load_model_from_nodes(nodes: DataFrame, mart: DataFrame) -> TreeModel:
    """Load a model from a node table alone, imputing missing velocities with the median from ``mart``."""
    return TreeModel.from_nodes(nodes, MartEncoding(velocity_median(mart), levels={}))


@dataclass(frozen=True)
class AlertScale:
    """A model and its minimum and maximum predicted risk on a reference mart, used to min-max scale any row's risk."""

    model: TreeModel
    least_risk: float | None
    greatest_risk: float | None
    tiers: Tiers = Tiers()

    @classmethod
    def fit(
        cls, mart: DataFrame, model: TreeModel, tiers: Tiers = Tiers()
    ) -> "AlertScale":
        """Fit the risk range on a mart. As in ``alerts``, an already scored mart is not rescored."""
        return cls(
            model,
            *_ensure_scored(mart, model).agg(F.min("risk"), F.max("risk")).first(),
            tiers,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, tiers: Tiers = Tiers()
    ) -> "AlertScale":
        return cls(
            TreeModel.load(spark, path),
            *spark.read.schema(_RISK_RANGE_SCHEMA).parquet(f"{path}/scale").first(),
            tiers,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save everything needed for scoring: the trees, velocity median, categorical levels and risk range."""
        self.model.save(spark, path)
        write_report(
            create_small_df(
                spark, [(self.least_risk, self.greatest_risk)], _RISK_RANGE_SCHEMA
            ),
            f"{path}/scale",
        )

    def alerts(self, mart: DataFrame) -> DataFrame:
        """Return the mart with velocity imputed and the score and alert tier added.

        The score is a min-max scaled risk, not a probability. It is clipped for risks outside the fitted range, and
        null if the minimum and maximum risk are equal.
        """
        score = lit(None).cast("double")
        if self.least_risk != self.greatest_risk:
            scaled_risk = (col("risk") - self.least_risk) / (
                self.greatest_risk - self.least_risk
            )
            score = least(greatest(scaled_risk, lit(0.0)), lit(1.0))
        scored = fill_velocity(
            _ensure_scored(mart, self.model), self.model.encoding.velocity_median
        )
        return scored.select(*mart.columns, score.alias(SCORE)).withColumn(
            LEVEL, self.tiers.level(col(SCORE))
        )


def build_self_scaled_alerts(
    mart: DataFrame, model: TreeModel, tiers: Tiers = Tiers()
) -> DataFrame:
    """Build alerts scaled to the mart's own risk range. The scored mart is materialized to avoid scoring it twice."""
    scored = materialize(model.score(mart).drop("margin"))
    return AlertScale.fit(scored, model, tiers).alerts(scored).drop("risk")


def _ensure_scored(mart: DataFrame, model: TreeModel) -> DataFrame:
    return mart if "risk" in mart.columns else model.score(mart)
