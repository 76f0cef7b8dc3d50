"""Strict parsers for numbers in string columns.

Spark's casts and JSON reader are lenient: they accept `1d` or a quoted `"NaN"` as a number and
ignore trailing text. Each parser here validates its input against a regex first and returns null
if it does not match. All quantifiers are possessive, so matching runs in linear time and cannot
overflow the stack on long inputs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, split, transform, when

OPTIONAL_WHITESPACE = r"[ \t\r]*+"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INFINITY = r"[+-]?+(?i:inf(?:inity)?+)"

JSON_WHITESPACE = r"[ \t\r\n]*+"
JSON_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def matches(text: Column, pattern: str) -> Column:
    """Return true where the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _json_array_pattern(element: str) -> str:
    item = f"{JSON_WHITESPACE}(?:{element}){JSON_WHITESPACE}"
    return rf"{JSON_WHITESPACE}\[(?:{item}(?:,{item})*+|{JSON_WHITESPACE})\]{JSON_WHITESPACE}"


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number or infinity, allowing surrounding whitespace."""
    return when(
        matches(
            text, f"{OPTIONAL_WHITESPACE}(?:{DECIMAL}|{INFINITY}){OPTIONAL_WHITESPACE}"
        ),
        text.cast("double"),
    )


def parse_fields(line: Column) -> Column:
    """Apply `parse_number` to each comma-separated field. Well-formed lines need only one check."""
    fields = split(line, ",")
    is_well_formed = matches(line, f"{DECIMAL}(?:,{DECIMAL})*+{OPTIONAL_WHITESPACE}")
    parsed_fields = transform(fields, parse_number)
    return when(is_well_formed, fields.cast("array<double>")).otherwise(parsed_fields)


def parse_csv_numbers(line: Column) -> Column:
    """Parse a CSV line of plain decimal numbers into an array. Empty fields become null."""
    field = f"(?:{DECIMAL})?+"
    numbers = transform(
        split(line, ","), lambda text: when(text != "", text.cast("double"))
    )
    return when(matches(line, f"{field}(?:,{field})*+"), numbers)


def parse_json_vector(text: Column) -> Column:
    """Parse a JSON array of numbers and nulls."""
    pattern = _json_array_pattern(f"{JSON_NUMBER}|null")
    return from_json(when(matches(text, pattern), text), "array<double>")


def parse_json_matrix(text: Column) -> Column:
    """Parse a JSON array of arrays of numbers, nulls and unquoted NaNs."""
    pattern = _json_array_pattern(_json_array_pattern(f"{JSON_NUMBER}|null|NaN"))
    return from_json(when(matches(text, pattern), text), "array<array<double>>")
