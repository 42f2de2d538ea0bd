"""Small column expressions: units, missing values and number parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a finite decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_seconds(c) -> Column:
    """Milliseconds (integer) to fractional seconds."""
    return col_of(c) / F.lit(1000.0)


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that aggregates skip it instead of being poisoned by it."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def strip_space(c) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_decimal_text(c) -> Column:
    """The finite number a decimal text stands for once trimmed; NULL when it is not one."""
    trimmed = strip_space(c)
    value = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def is_decimal_text(c) -> Column:
    """True when the text, trimmed, reads as a finite decimal number; False for NULL."""
    return parse_decimal_text(c).isNotNull()
