"""Helpers for era labels: week numbers padded to four digits, or non-numeric for live rows."""

from pyspark.sql import Column
from pyspark.sql.functions import asc, col, when

ERA_FORMAT = "%04d"


def era_number(era_col: str = "era") -> Column:
    """Parse the era label as an integer, or return null unless it is four to nine digits."""
    return when(col(era_col).rlike(r"\A[0-9]{4,9}\z"), col(era_col).try_cast("int"))


def era_order(era_col: str = "era") -> list[Column]:
    """Return sort keys that order eras chronologically, with non-numeric labels last."""
    return [era_number(era_col).asc_nulls_last(), asc(era_col)]
