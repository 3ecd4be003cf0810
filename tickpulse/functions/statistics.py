"""Statistical aggregates over non-null values.

Undefined results are returned as null, never as an error or floating-point noise. ``weight_col`` names a
frequency weight column: the number of observations each pre-aggregated row represents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance(value_col: str) -> Column:
    # Min and max are exact, whereas the variance of a constant can be nonzero due to floating-point error.
    return F.min(value_col) < F.max(value_col)


def _weighted_covariance(x: str, y: str, weight_col: str | None) -> Column:
    if weight_col is None:
        return F.covar_pop(x, y)
    mean_product = F.try_divide(
        F.sum(F.col(weight_col) * F.col(x) * F.col(y)), F.sum(weight_col)
    )
    return mean_product - weighted_mean(x, weight_col) * weighted_mean(y, weight_col)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    return F.try_divide(F.sum(F.col(weight_col) * F.col(value_col)), F.sum(weight_col))


def weighted_stddev(value_col: str, weight_col: str) -> Column:
    """Return the weighted sample standard deviation, or null for a single observation."""
    variance = F.when(
        _has_variance(value_col),
        F.abs(_weighted_covariance(value_col, value_col, weight_col)),
    ).otherwise(0.0)
    return F.sqrt(F.try_divide(variance * F.sum(weight_col), F.sum(weight_col) - 1))


def correlation(x: str, y: str, weight_col: str | None = None) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    stddev_product = F.sqrt(
        F.abs(
            _weighted_covariance(x, x, weight_col)
            * _weighted_covariance(y, y, weight_col)
        )
    )
    return F.when(
        _has_variance(x) & _has_variance(y),
        clamp_to_unit_range(
            F.try_divide(_weighted_covariance(x, y, weight_col), stddev_product)
        ),
    )


def slope(x: str, y: str, weight_col: str | None = None) -> Column:
    """Return the least-squares regression slope of ``y`` on ``x``, or null if either column is constant."""
    return F.when(
        _has_variance(x) & _has_variance(y),
        F.try_divide(
            _weighted_covariance(x, y, weight_col),
            _weighted_covariance(x, x, weight_col),
        ),
    )


def clamp_to_unit_range(value: Column) -> Column:
    """Clamp ``value`` to [-1, 1] to correct for floating-point rounding error."""
    return F.when(F.abs(value) > 1, F.signum(value)).otherwise(value)
