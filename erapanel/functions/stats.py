"""Statistical expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

TAIL_POWER = 1.5

# Scores closer than this are treated as equal, so rounding error never decides a comparison.
TOLERANCE = 1e-9


def signed_power(value: Column, power: float = TAIL_POWER) -> Column:
    """Raise the absolute value to a power, preserving the sign."""
    if power == 1.5:
        return value * sqrt(F.abs(value))
    return signum(value) * F.pow(F.abs(value), power)


def has_variation(value: Column | str) -> Column:
    """Aggregate: true if the group is not constant. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    """Compute a Pearson correlation from moments, clipped to [-1, 1] to absorb rounding error."""
    ratio = try_divide(covariance, sqrt(variance_x) * sqrt(variance_y))
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: correlation of two columns with no missing values, null if either is constant."""
    corr = correlation(covar_pop(x, y), var_pop(x), var_pop(y))
    return when(has_variation(x) & has_variation(y), corr)


def root_mean_square(value: Column) -> Column:
    """Aggregate: the square root of the mean square."""
    return sqrt(avg(value * value))


def sharpe_ratio(mean: Column, std: Column) -> Column:
    """Return mean over standard deviation (not annualized), or null for a constant series."""
    return when(std >= TOLERANCE, try_divide(mean, std))
