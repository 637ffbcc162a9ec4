"""Encode mart rows as numeric model inputs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    nullif,
    percentile_approx,
)

from churnspan.functions.numeric import array_literal
from churnspan.operators.design import Design, indicator
from churnspan.operators.quantiles import exact_median
from churnspan.schemas import (
    CATEGORICAL_PREDICTORS,
    CHURNED,
    MISSING_VELOCITY,
    NUMERIC_PREDICTORS,
    TENURE,
    VELOCITY,
)
from churnspan.sources.tables import collect_bounded

# The encoding is sent to every task with its model, so its size is checked when it is collected.
MAX_LEVELS = 2_000_000


def observed_velocity() -> Column:
    """Return the cart velocity, with the mart's missing-value sentinel replaced by null."""
    return nullif(col(VELOCITY), lit(MISSING_VELOCITY))


def observed_values() -> dict[str, Column]:
    """Return the numeric predictors without imputation."""
    return {name: predictor_column(name, None) for name in NUMERIC_PREDICTORS}


def unpivot_observed_values(mart: DataFrame) -> DataFrame:
    """Unpivot to one row per customer and non-null numeric predictor, with ``feature``, ``value`` and the label."""
    wide_df = mart.withColumns(observed_values())
    return wide_df.unpivot(
        [TENURE, CHURNED], list(NUMERIC_PREDICTORS), "feature", "value"
    ).filter("value IS NOT NULL")


def filter_known_age(mart: DataFrame) -> DataFrame:
    """Drop customers with a null age, whom linear models cannot use. Age is the only predictor that is not imputed."""
    return mart.filter("age IS NOT NULL")


def velocity_median(mart: DataFrame) -> float | None:
    return exact_median(mart, observed_velocity())


def fill_velocity(mart: DataFrame, median: float | None) -> DataFrame:
    return mart.withColumn(VELOCITY, predictor_column(VELOCITY, median))


def fill_velocity_approximately(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Impute missing velocities with the approximate median and flag them in ``was_missing``."""
    median = mart.agg(percentile_approx(observed_velocity(), 0.5, accuracy)).scalar()
    return mart.withColumns(
        {
            "was_missing": observed_velocity().isNull(),
            VELOCITY: coalesce(observed_velocity(), median),
        }
    )


def indicator_levels(mart: DataFrame) -> DataFrame:
    """Return distinct ``category`` and ``level`` pairs, excluding each reference level (first in code point order)."""
    levels = (
        mart.select(*CATEGORICAL_PREDICTORS)
        .unpivot([], list(CATEGORICAL_PREDICTORS), "category", "level")
        .dropna()
        .distinct()
    )
    reference_levels = levels.groupBy("category").agg(F.min("level").alias("level"))
    return levels.join(reference_levels, ["category", "level"], "left_anti")


def predictor_table(mart: DataFrame) -> DataFrame:
    """Return the mart's predictor names in a ``feature`` column, without collecting them to the driver."""
    numeric = mart.sparkSession.range(1).select(
        explode(lit(list(NUMERIC_PREDICTORS))).alias("feature")
    )
    return numeric.union(
        indicator_levels(mart).select(concat_ws("_", "category", "level"))
    )


def predictor_column(name: str, median: float | None) -> Column:
    """Return the named predictor as a double expression over mart rows.

    Predictor names are never used as column names: levels are free text, and Spark would resolve ``gender_F``
    and ``gender_f`` to the same column.
    """
    if name == VELOCITY:
        return coalesce(observed_velocity(), lit(median))
    if name in NUMERIC_PREDICTORS:
        return col(name).cast("double")
    for category in CATEGORICAL_PREDICTORS:
        if name.startswith(f"{category}_"):
            return indicator(category, name.removeprefix(f"{category}_"))
    raise ValueError(f"The mart has no predictor {name!r}")


def signed_label() -> Column:
    """Encode tenure and the churn flag as one number, negative when censored. The offset of 1 gives tenure 0 a sign."""
    return expr(f"if({CHURNED} = 1, {TENURE} + 1, -1 - {TENURE})")


@dataclass(frozen=True)
class MartEncoding:
    """Encoding parameters fitted on a mart and applied consistently to both that mart and new rows."""

    velocity_median: float | None
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, mart: DataFrame) -> "MartEncoding":
        rows = collect_bounded(
            indicator_levels(mart), MAX_LEVELS, "category levels"
        ).to_pylist()
        levels = {
            name: sorted(row["level"] for row in rows if row["category"] == name)
            for name in CATEGORICAL_PREDICTORS
        }
        return cls(velocity_median(mart), levels)

    @property
    def predictors(self) -> list[str]:
        """Predictor names in model order: age, the six features, then the indicators."""
        return list(self.inputs())

    def inputs(self) -> Design:
        numeric = {
            name: predictor_column(name, self.velocity_median)
            for name in NUMERIC_PREDICTORS
        }
        return Design(
            numeric,
            {name: self.levels.get(name, []) for name in CATEGORICAL_PREDICTORS},
        )

    def linear_inputs(self) -> Design:
        """Return the inputs for models that cannot handle missing values."""
        if self.velocity_median is None:
            raise ValueError(f"Every value of {VELOCITY} is missing")
        return self.inputs()

    def model_frame(self, mart: DataFrame) -> DataFrame:
        """Encode the mart. The ``indicators`` column metadata lists all predictor names under ``predictors``."""
        design = self.inputs()
        # Slice each one-hot vector from a constant array of zeros with a single 1; the level code sets the offset.
        one_hot_vectors = (
            F.slice(
                array_literal([0] * (count - 1) + [1] + [0] * count, "int"),
                count + 1 - code,
                count,
            )
            for code, count in zip(
                design.coded_columns()[len(NUMERIC_PREDICTORS) :], design.level_counts
            )
        )
        return fill_velocity(mart, self.velocity_median).select(
            "user_id",
            *NUMERIC_PREDICTORS,
            concat(*one_hot_vectors).alias(
                "indicators", metadata={"predictors": self.predictors}
            ),
            TENURE,
            CHURNED,
            signed_label().alias("signed_label"),
        )
