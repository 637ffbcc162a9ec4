"""Jobs that apply a trained tree model to produce risk scores, alerts and dashboard views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnspan.operators import curves, dashboard, forecast
from churnspan.operators.alerts import (
    LEVEL,
    AlertScale,
    Tiers,
    build_self_scaled_alerts,
    load_model_from_nodes,
)
from churnspan.operators.boosting.ensemble import TreeModel
from churnspan.operators.mart import build_mart
from churnspan.operators.reasons import explain_margins
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.schemas import (
    ALERTS,
    BIGINT,
    CATEGORICAL_PREDICTORS,
    CHANNEL,
    CHURNED,
    MART,
    STRING,
    schema,
)
from churnspan.sources.csv_export import read_csv, write_csv
from churnspan.sources.storage import cached, materialize, new_temp_path
from churnspan.sources.tables import read_shop, read_table, create_small_df


@dataclass(frozen=True)
class Scoring:
    """Model source and alert tier thresholds used for scoring.

    ``model_path`` is the ``model`` directory of a training run, which includes its imputation median and alert scale.
    If it is not set, the model is read from the ``model_nodes`` table, and the median and scale are fitted on the mart.
    """

    model_path: str | None = None
    critical_from: float = Tiers.critical_from
    warning_from: float = Tiers.warning_from

    @property
    def tiers(self) -> Tiers:
        return Tiers(self.critical_from, self.warning_from)

    def model(self, data_dir: str, mart: DataFrame) -> TreeModel:
        if self.model_path:
            return TreeModel.load(mart.sparkSession, self.model_path)
        return load_model_from_nodes(
            read_table(mart.sparkSession, data_dir, "model_nodes"), mart
        )

    def scale(self, spark: SparkSession, data_dir: str) -> AlertScale:
        """Return a fixed alert scale for scoring new rows."""
        if self.model_path:
            return AlertScale.load(spark, self.model_path, self.tiers)
        mart = read_table(spark, data_dir, "mart_extract")
        return AlertScale.fit(mart, self.model(data_dir, mart), self.tiers)

    def risks(self, spark: SparkSession, data_dir: str) -> DataFrame:
        mart = read_table(spark, data_dir, "mart_extract")
        return self.model(data_dir, mart).score(mart)

    def alerts(
        self, spark: SparkSession, data_dir: str, mart: DataFrame | None = None
    ) -> DataFrame:
        """Build alerts for ``mart``, which defaults to the ``mart_extract`` table."""
        mart = read_table(spark, data_dir, "mart_extract") if mart is None else mart
        if self.model_path:
            return self.scale(spark, data_dir).alerts(mart)
        return build_self_scaled_alerts(mart, self.model(data_dir, mart), self.tiers)


# Default scenario for ``rule_change_impact`` when neither rules nor scoring options are passed.
PROPOSED_RULES = MartRules(
    undone_statuses=("Cancelled", "cancelled", "Returned"),
    lookback_days=0,
    night_hours=(0, 1, 2, 3),
    first_day_hours=24,
    inactive_days=60,
    followup_days=60,
)
PROPOSED_SCORING = Scoring(critical_from=0.8, warning_from=0.5)


def risk_scores(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return the model margin and relative churn hazard for each customer."""
    return scoring.risks(spark, data_dir).select("user_id", "margin", "risk")


def alert_reasons(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Decompose each customer's margin into contributions from the nine input features to guide outreach."""
    mart = read_table(spark, data_dir, "mart_extract")
    return explain_margins(mart, scoring.model(data_dir, mart))


def model_churn_forecast(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Forecast churn probabilities and median days to churn from each active customer's predicted risk."""
    return forecast.churn_forecast(
        scoring.risks(spark, data_dir).withColumnRenamed("risk", "relative_hazard")
    )


def alert_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Write each customer's score and alert tier as CSV to ``alerts``, with a backup in ``alerts_backup``."""
    output_dir = output_dir or new_temp_path(spark, "alert-export")
    write_csv(
        scoring.alerts(spark, data_dir),
        f"{output_dir}/alerts",
        f"{output_dir}/alerts_backup",
    )
    return read_csv(spark, f"{output_dir}/alerts", ALERTS)


def update_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Score all mart rows and updates on the same fixed scale, and write their risks and tiers to ``alerts``."""
    path = f"{output_dir or new_temp_path(spark, 'update-rescoring')}/alerts"
    scale = scoring.scale(spark, data_dir)
    updates = (
        read_table(spark, data_dir, "mart_updates")
        .select("update_id", *MART.names)
        .distinct()
    )
    mart_with_updates = updates.unionByName(
        read_table(spark, data_dir, "mart_extract"), allowMissingColumns=True
    )
    alerts = scale.alerts(scale.model.score(mart_with_updates).drop("margin"))
    write_csv(alerts, path)
    return read_csv(spark, path, alerts.schema)


def raw_customer_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring: Scoring = Scoring(),
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the mart from the raw tables and write its alerts to ``alerts``, without retraining."""
    path = f"{output_dir or new_temp_path(spark, 'rescoring')}/alerts"
    write_csv(_build_alerts_from_raw(spark, data_dir, scoring, rules), path)
    return read_csv(spark, path, ALERTS)


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    scoring: Scoring | None = None,
    rules: MartRules | None = None,
) -> DataFrame:
    """Rebuild features, labels and alerts with alternative rules, joined to each customer's default label and tier.

    An omitted option keeps its default. If both are omitted, the job uses ``PROPOSED_RULES`` and
    ``PROPOSED_SCORING``. This is a full outer join, so a customer missing from either mart has nulls on that side.
    """
    if scoring is None and rules is None:
        scoring, rules = PROPOSED_SCORING, PROPOSED_RULES
    scoring = scoring or Scoring()
    rules = rules or DEFAULT_RULES
    baseline = _build_alerts_from_raw(
        spark, data_dir, Scoring(scoring.model_path), DEFAULT_RULES
    ).selectExpr(
        "user_id", f"{CHURNED} AS default_{CHURNED}", f"{LEVEL} AS default_{LEVEL}"
    )
    return (
        _build_alerts_from_raw(spark, data_dir, scoring, rules)
        .drop("age", *CATEGORICAL_PREDICTORS)
        .join(baseline, "user_id", "full")
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alerts_path: str | None = None,
) -> DataFrame:
    """Overwrite the three dashboard CSV extracts from the published alerts and return their row and customer counts.

    If ``alerts_path`` is not set, the alerts are published first.
    """
    output_dir = output_dir or new_temp_path(spark, "dashboard")
    alerts = (
        read_csv(spark, alerts_path, ALERTS)
        if alerts_path
        else alert_export(spark, data_dir, output_dir)
    )
    with cached(alerts):
        n_critical = write_csv(
            dashboard.rank_critical_customers(alerts),
            f"{output_dir}/critical_alert_list",
        )
        n_points = write_csv(dashboard.map_points(alerts), f"{output_dir}/segment_map")
        n_hazard_rows = write_csv(
            curves.nelson_aalen(alerts, [CHANNEL]),
            f"{output_dir}/channel_cumulative_hazard",
        )
        extract_counts = [
            ("critical_alert_list", n_critical, n_critical),
            ("segment_map", n_points, n_points),
            ("channel_cumulative_hazard", n_hazard_rows, alerts.count()),
        ]
    return create_small_df(
        spark,
        extract_counts,
        schema(extract_name=STRING, n_rows=BIGINT, n_customers=BIGINT),
    )


def critical_alert_list(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rank all critical customers by outreach priority for the service team."""
    return dashboard.rank_critical_customers(scoring.alerts(spark, data_dir))


def segment_map(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return each customer's tier and segment map coordinates (cart velocity vs. context switch density)."""
    return dashboard.map_points(scoring.alerts(spark, data_dir))


def segment_map_grid(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Count customers by tier in each segment map cell, for marts too large to plot point by point."""
    return dashboard.map_grid(scoring.alerts(spark, data_dir))


def segment_map_sample(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Sample 2,000 segment map points per tier so that the small critical tier stays visible."""
    return dashboard.map_sample(scoring.alerts(spark, data_dir))


def segment_drilldown(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """List the critical customers inside each bounding box that analysts selected on the segment map."""
    return dashboard.drilldown(
        scoring.alerts(spark, data_dir), read_table(spark, data_dir, "map_selections")
    )


def alert_tier_summary(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Count the customers in each tier, overall and by channel, to plan outreach."""
    return dashboard.tier_summary(scoring.alerts(spark, data_dir))


def alert_tier_survival(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve for each tier to check whether higher tiers churn sooner."""
    return curves.kaplan_meier(scoring.alerts(spark, data_dir), [LEVEL]).drop(
        "censored"
    )


def _build_alerts_from_raw(
    spark: SparkSession, data_dir: str, scoring: Scoring, rules: MartRules
) -> DataFrame:
    return scoring.alerts(
        spark, data_dir, materialize(build_mart(read_shop(spark, data_dir), rules))
    )
