"""Missing value handling. Inputs may use null or NaN; library outputs always use null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nan_to_null(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null, preserving its name."""
    return expr(f"nanvl(double(`{name}`), double(NULL))").alias(name)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities in a numeric column with null, preserving its name."""
    return expr(f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)").alias(name)


def is_present(name: str) -> Column:
    """Return true where the numeric column is neither null nor NaN."""
    return expr(f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)")


def all_present(names: Iterable[str]) -> Column:
    """Return true where none of the numeric columns is null or NaN."""
    missing_checks = [f"`{name}` IS NULL OR isnan(`{name}`)" for name in names]
    return expr(f"NOT greatest(false, {', '.join(missing_checks) or 'false'})")
