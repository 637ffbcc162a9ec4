from pyspark.sql.functions import col

from churnspan.operators.alerts import Tiers


def test_tier_lower_bounds_are_inclusive(spark):
    scores_df = spark.createDataFrame(
        [(None,), (0.39,), (0.40,), (0.74,), (0.75,)], "score double"
    )
    assert [
        row[0] for row in scores_df.select(Tiers().level(col("score"))).collect()
    ] == [
        "✅ STABLE (Low Risk)",
        "✅ STABLE (Low Risk)",
        "⚠️ WARNING (Medium Risk)",
        "⚠️ WARNING (Medium Risk)",
        "\U0001f6a8 CRITICAL (High Churn Risk)",
    ]
