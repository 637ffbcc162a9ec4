"""Tail probabilities and quantiles for the significance tests."""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_P_VALUE = 1e-300


def normal_critical_value(alpha: float) -> float:
    """Return the critical z-value for a two-sided interval at confidence level ``1 - alpha``."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def chi_square_sf(statistic_col: str, dof: int = 1) -> Column:
    """Return the chi-square upper-tail probability of a column, or 0 if it is below ``MIN_P_VALUE``.

    Evaluates the regularised incomplete gamma function, using its power series near zero and its continued
    fraction in the tail (Abramowitz and Stegun 6.5.29 and 6.5.31).
    """
    shape = f"{dof / 2}D"
    x = f"({statistic_col} / 2D)"
    n_terms = 150 + 10 * math.isqrt(dof)
    prefactor = f"exp({shape} * ln({x}) - {x} - ({math.lgamma(dof / 2)}D))"
    series = f"aggregate(sequence({n_terms}, 1), 1D, (rest, k) -> 1 + rest * {x} / ({shape} + k)) / {shape}"
    fraction = f"aggregate(sequence({n_terms}, 1), {x}, (rest, k) -> {x} + (k - {shape}) / (1 + k / rest))"
    return expr(f"""
        CASE WHEN {x} <= 0 THEN 1D
             WHEN {x} < {shape} + 1 THEN 1 - {prefactor} * {series}
             WHEN {prefactor} / {fraction} < {MIN_P_VALUE}D THEN 0D
             ELSE {prefactor} / {fraction}
        END""")
