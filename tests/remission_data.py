"""Remission times in weeks from Freireich et al. (1963), a standard survival analysis reference dataset."""

TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
PLACEBO = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"


def make_remission_df(spark):
    """Build a DataFrame of both trial arms. A trailing "+" marks a censored time."""
    rows = [
        (int(time.rstrip("+")), int(not time.endswith("+")), is_placebo)
        for is_placebo, times in ((False, TREATED), (True, PLACEBO))
        for time in times.split()
    ]
    return spark.createDataFrame(
        rows, "tenure_days long, is_churned long, placebo boolean"
    )
