"""P-values as column expressions, so any number of tests can be evaluated without collecting to the driver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_p_value(statistic: str, dof: str) -> Column:
    """Return the chi-square upper-tail probability, using the Commons Math library that ships with Spark."""
    tail = f"reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', {dof} / 2, {statistic} / 2)"
    return F.expr(f"if({dof} > 0 AND {statistic} IS NOT NULL, double({tail}), NULL)")


def ks_p_value(statistic: str, n_first: str, n_second: str) -> Column:
    """Return the asymptotic p-value of the two-sample Kolmogorov-Smirnov test, using Kolmogorov's series.

    For a scaled statistic below 0.2 the series converges slowly, and its sum is 1 to twelve decimal places.
    """
    scaled = f"({statistic} * sqrt(try_divide(double({n_first}) * {n_second}, {n_first} + {n_second})))"
    term = f"2 * pow(-1, k - 1) * exp(-2 * pow(k * {scaled}, 2))"
    return F.expr(
        f"if({scaled} < 0.2, 1D, aggregate(sequence(1, 30), 0D, (total, k) -> total + {term}))"
    )
