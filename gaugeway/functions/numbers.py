"""Strict numeric parsing of string columns.

A plain cast also accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats, which indicate
corrupt data when they appear in a feed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": DECIMAL_PATTERN,
    "double": DECIMAL_PATTERN,
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the given numeric SQL type, allowing surrounding spaces; null if invalid."""
    return F.when(
        is_full_match(text, f" *+{_PATTERNS_BY_TYPE[type_name]} *+"),
        text.try_cast(type_name),
    )


def parse_value(text: Column, type_name: str) -> Column:
    """Return ``text`` unchanged for a string field, otherwise parse it as a number."""
    return text if type_name == "string" else parse_number(text, type_name)


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark sorts above both."""
    return F.abs(number) < float("inf")
