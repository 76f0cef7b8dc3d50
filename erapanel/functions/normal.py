"""The standard normal quantile function (inverse CDF) as SQL arithmetic, since Spark lacks one.

Implements Wichura's algorithm AS 241 (Applied Statistics 37(3), 1988) without the extreme-tail
branch. The error is below 1e-12 for any rank among up to 10^12 rows, and the expression is small
enough that the JVM can still compile a stage that uses it several times.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Rational function coefficients, as (numerator, denominator) pairs in order of increasing degree.
CENTRAL_COEFFICIENTS = (
    (3.387132872796366608, 1.0),
    (133.14166789178437745, 42.313330701600911252),
    (1971.5909503065514427, 687.1870074920579083),
    (13731.693765509461125, 5394.1960214247511077),
    (45921.953931549871457, 21213.794301586595867),
    (67265.770927008700853, 39307.89580009271061),
    (33430.575583588128105, 28729.085735721942674),
    (2509.0809287301226727, 5226.495278852854561),
)
TAIL_COEFFICIENTS = (
    (1.42343711074968357734, 1.0),
    (4.6303378461565452959, 2.05319162663775882187),
    (5.7694972214606914055, 1.6763848301838038494),
    (3.64784832476320460504, 0.68976733498510000455),
    (1.27045825245236838258, 0.14810397642748007459),
    (0.24178072517745061177, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.475938084995344946e-4),
    (7.7454501427834140764e-4, 1.05075007164441684324e-9),
)


def _polynomial_sql(coefficients: tuple[float, ...], x: str) -> str:
    *lower_order, sql = (f"{coefficient:.17e}" for coefficient in coefficients)
    for coefficient in reversed(lower_order):
        sql = f"({coefficient} + {x} * {sql})"
    return sql


def _rational_function_sql(
    coefficient_pairs: tuple[tuple[float, float], ...], x: str
) -> str:
    return " / ".join(
        _polynomial_sql(coefficients, x) for coefficients in zip(*coefficient_pairs)
    )


def radius_sql(tail: str) -> str:
    """Return SQL for the rational functions' argument, given a tail probability of at most 0.5."""
    return (
        f"CASE WHEN {tail} >= 75e-3 THEN 180625e-6 - (5e-1 - {tail}) * (5e-1 - {tail}) "
        f"ELSE sqrt(-ln({tail})) - 16e-1 END"
    )


def upper_quantile_sql(tail: str, radius: str) -> str:
    """Return SQL for the standard normal quantile with upper-tail probability `tail`."""
    return (
        f"CASE WHEN {tail} >= 75e-3 THEN (5e-1 - {tail}) * {_rational_function_sql(CENTRAL_COEFFICIENTS, radius)} "
        f"ELSE {_rational_function_sql(TAIL_COEFFICIENTS, radius)} END"
    )


def with_normal_quantiles(df: DataFrame, **masses: tuple[str, str]) -> DataFrame:
    """Add a standard normal quantile column for each `name=(below, above)`.

    `below` and `above` are SQL expressions for the probability mass on either side of the quantile,
    on any common scale. Taking both instead of one probability preserves precision in the upper
    tail. The radius is a separate non-null column, so it is computed once and needs no null checks.
    """
    tails, radii, quantiles = {}, {}, {}
    for name, (below, above) in masses.items():
        tail = f"_tail_{len(tails)}"
        radius = f"_radius_{len(tails)}"
        tails[tail] = expr(f"least({below}, {above}) / (({below}) + ({above}))")
        radii[radius] = expr(f"coalesce({radius_sql(tail)}, 0D)")
        sign = f"sign(({below}) - ({above}))"
        quantiles[name] = expr(f"{sign} * {upper_quantile_sql(tail, radius)}")
    return (
        df.withColumns(tails)
        .withColumns(radii)
        .withColumns(quantiles)
        .drop(*tails, *radii)
    )
