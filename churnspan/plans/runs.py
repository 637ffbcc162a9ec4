"""End-to-end modelling runs that produce statistics, a tuned model and alerts from a mart or the raw tables.

In its output directory, a run writes ``alerts`` and ``alerts_backup``, logs its metrics to ``metrics``, and
stores all other artifacts in ``runs/<run_id>``. When rerun with the same ID, an interrupted run skips its
completed stages, and a completed run overwrites its results.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from churnspan.operators import cox_reports
from churnspan.operators.alerts import AlertScale, Tiers
from churnspan.operators.collinearity import variance_inflation
from churnspan.operators.cox import fit_cox
from churnspan.operators.encoding import MartEncoding, filter_known_age
from churnspan.operators.mart import build_mart
from churnspan.operators.rules import DEFAULT_RULES, MartRules
from churnspan.operators.skew import repeat_rows
from churnspan.plans.survival import compute_burnout_curves, run_burnout_logrank_test
from churnspan.plans.training import Search, tune_and_refit
from churnspan.schemas import ALERTS, DOUBLE, INT, MART, STRING, schema
from churnspan.sources import mart_files
from churnspan.sources.csv_export import read_csv, write_csv
from churnspan.sources.run_record import Run, open_run, find_unfinished_run
from churnspan.sources.storage import materialize, new_temp_path
from churnspan.sources.tables import read_shop, read_table, write_report

METRICS = schema(
    run_id=STRING, metric=STRING, item=STRING, step=INT, metric_value=DOUBLE
)

# Maps each metric to its source table in the run and the SQL expressions for its item, step and value.
_METRIC_SOURCES = {
    "vif": ("collinearity", "feature", "0", "vif"),
    "logrank_p_value": ("logrank", "''", "0", "p_value"),
    "cox_aic": ("cox_fit", "''", "0", "aic"),
    "trial_c_index": ("trials", "''", "trial", "c_index"),
    "trial_learning_rate": ("trials", "''", "trial", "learning_rate"),
    "trial_max_depth": ("trials", "''", "trial", "max_depth"),
    "final_c_index": ("final", "''", "0", "c_index"),
    "train_loss": ("losses", "''", "epoch", "train_loss"),
    "test_loss": ("losses", "''", "epoch", "test_loss"),
    "split_count": ("importance", "feature", "0", "splits"),
}


def mart_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    fallback_path: str | None = None,
) -> DataFrame:
    """Load mart CSV files into typed rows. All lines are written to ``lines``, with the raw text of rejected ones.

    Files are read from ``csv_path``, or from ``fallback_path`` if that path does not exist. If ``csv_path`` is
    not set, they are restored from the ``mart_csv_lines`` archive table.
    """
    load_dir = output_dir or new_temp_path(spark, "mart-load")
    return _load_mart_csv(spark, data_dir, load_dir, csv_path, fallback_path).mart


def mart_csv_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Count rejected lines by mart file and reason, with an example line to send to the file's producer."""
    rejected = _load_mart_csv(
        spark, data_dir, output_dir or new_temp_path(spark, "mart-load"), csv_path, None
    ).rejected
    return rejected.groupBy("file_name", "reason").agg(
        count("*").alias("n_lines"), F.min("line_text").alias("example")
    )


def churn_alert_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    fallback_path: str | None = None,
    run_id: str | None = None,
    search: Search = Search(),
    tiers: Tiers = Tiers(),
) -> DataFrame:
    """Model churn on mart CSV files, resolved as in ``mart_csv_load``, and publish an alert for each valid record."""
    output_dir = output_dir or new_temp_path(spark, "alert-run")
    with open_run(
        spark,
        output_dir,
        f"alerts from the mart files in {csv_path or data_dir}",
        run_id,
    ) as run:
        run.stage(
            "load",
            lambda: _load_mart_csv(
                spark, data_dir, run.folder, csv_path, fallback_path
            ).counts,
        )
        records = mart_files.get_valid_records(
            spark.read.schema(mart_files.SORTED_LINES).parquet(f"{run.folder}/lines")
        )
        # Files may contain duplicate IDs or fully duplicate records. Number the duplicates to give each a unique key.
        keyed_records = materialize(
            repeat_rows(records.groupBy(*MART.names).count(), "count", "copy_no").drop(
                "count"
            )
        )
        _model(run, keyed_records, keyed_records.columns, search)
        return _publish_alerts(run, records, tiers)


def raw_to_alerts_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    search: Search = Search(),
    tiers: Tiers = Tiers(),
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart from the raw tables, model churn on it and publish the alerts.

    If the last run with the same input, output and options was interrupted or failed, it is resumed.
    """
    output_dir = output_dir or new_temp_path(spark, "raw-to-alerts")
    description = (
        f"alerts from the raw tables in {data_dir} with {rules}, {search} and {tiers}"
    )
    with open_run(
        spark,
        output_dir,
        description,
        run_id or find_unfinished_run(spark, output_dir, description),
    ) as run:
        path = f"{run.folder}/mart"
        run.stage(
            "mart",
            lambda: {
                "customers": write_csv(
                    build_mart(read_shop(spark, data_dir), rules), path
                )
            },
        )
        mart = materialize(read_csv(spark, path, MART))
        _model(run, mart, ["user_id"], search)
        return _publish_alerts(run, mart, tiers)


def run_metrics_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    search: Search = Search(),
) -> DataFrame:
    """Run a churn modelling experiment on the mart and return its logged metrics, without publishing alerts."""
    output_dir = output_dir or new_temp_path(spark, "experiments")
    with open_run(
        spark, output_dir, f"experiment on the mart in {data_dir}", run_id
    ) as run:
        _model(run, read_table(spark, data_dir, "mart_extract"), ["user_id"], search)
        return read_metrics(spark, output_dir).filter(col("run_id") == run.run_id)


def read_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics logged by all runs in ``output_dir``."""
    return (
        spark.read.schema(METRICS)
        .parquet(f"{output_dir}/metrics")
        .select(*METRICS.names)
    )


def _load_mart_csv(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    csv_path: str | None,
    fallback_path: str | None,
) -> mart_files.MartLoad:
    if csv_path is None:
        csv_path = f"{folder}/restored"
        mart_files.restore_files(
            read_table(spark, data_dir, "mart_csv_lines"), csv_path
        )
    return mart_files.load_mart_files(spark, csv_path, f"{folder}/lines", fallback_path)


def _model(run: Run, mart: DataFrame, key: Sequence[str], search: Search) -> None:
    """Run the shared modelling stages. The Cox model is explanatory; only the tree model is used for alerts."""
    encoding = MartEncoding(
        **run.stage("encoding", lambda: asdict(MartEncoding.fit(mart)))
    )
    known_age_mart = filter_known_age(mart)

    def collinearity() -> None:
        write_report(
            variance_inflation(known_age_mart, encoding.linear_inputs()),
            f"{run.folder}/collinearity",
        )

    def survival() -> None:
        write_report(compute_burnout_curves(mart), f"{run.folder}/survival_curves")
        write_report(run_burnout_logrank_test(mart), f"{run.folder}/logrank")

    def cox() -> None:
        model = fit_cox(known_age_mart, encoding.linear_inputs())
        write_report(
            cox_reports.hazard_summary(run.spark, model), f"{run.folder}/cox_summary"
        )
        write_report(
            cox_reports.fit_statistics(known_age_mart, model), f"{run.folder}/cox_fit"
        )

    def trees() -> None:
        tune_and_refit(mart, encoding, run.folder, key, search)

    for stage in (collinearity, survival, cox, trees):
        run.stage(stage.__name__, stage)
    run.stage("metrics", lambda: _log_metrics(run))


def _log_metrics(run: Run) -> None:
    table_names = {table for table, *_ in _METRIC_SOURCES.values()}
    tables = {
        name: run.spark.read.parquet(f"{run.folder}/{name}") for name in table_names
    }
    metric_dfs = (
        tables[table]
        .selectExpr(f"'{run.run_id}'", f"'{metric}'", item, step, f"double({value})")
        .toDF(*METRICS.names)
        for metric, (table, item, step, value) in _METRIC_SOURCES.items()
    )
    writer = (
        reduce(DataFrame.union, metric_dfs)
        .repartition(1)
        .write.option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(f"{run.output_dir}/metrics", "overwrite", "run_id")


def _publish_alerts(run: Run, mart: DataFrame, tiers: Tiers) -> DataFrame:
    path = f"{run.output_dir}/alerts"

    def export_alerts() -> dict:
        scale = AlertScale.load(run.spark, f"{run.folder}/model", tiers)
        return {"exported": write_csv(scale.alerts(mart), path, f"{path}_backup")}

    run.stage("alerts", export_alerts)
    return read_csv(run.spark, path, ALERTS)
