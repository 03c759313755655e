"""Arithmetic and statistical expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > -_INFINITY) & (value < _INFINITY)


def is_positive_finite(value: Column) -> Column:
    """Check that the value is greater than zero and neither infinite nor NaN."""
    return (value > 0) & (value < _INFINITY)


def relative_change(new_value: Column, old_value: Column) -> Column:
    """Return the change as a fraction of ``old_value``, or null if ``old_value`` is zero."""
    return F.try_divide(new_value - old_value, old_value)


def sum_or_zero(value: Column) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def varies(value: Column) -> Column:
    """Aggregate function: check that the values are not all equal. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation, or null for a constant series, where ``corr`` raises."""
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        varies(x) & varies(y),
        F.when(F.abs(pearson_r) > 1, F.signum(pearson_r)).otherwise(pearson_r),
    )


def slope(y: Column, x: Column) -> Column:
    """Aggregate function: return the OLS slope (with intercept) of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(varies(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
