"""Lenient parsing of CSV field text, as a type-inferring batch reader does it.

All rules are column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a batch reader treats as a missing value (compared exactly).
NULL_TOKENS = ["", "NaN", "NULL", "n/a", "NA", "#N/A", "None", "nan", "null", "<NA>"]

# Field texts a type-inferring reader turns into booleans.
BOOLEAN_TOKENS = ["True", "TRUE", "true", "False", "FALSE", "false"]

# Decimal text with optional sign, fraction and exponent, or an infinity; white space around it
# is allowed. Thousands separators, units and the JVM's 'd'/'f' suffixes do not match.
NUMBER_PATTERN = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"


def is_null_field(c: Column) -> Column:
    """True when the field is absent or one of the missing-value tokens."""
    return c.isNull() | c.isin(NULL_TOKENS)


def non_null_field(c: Column) -> Column:
    """The field text, or null when it is a missing-value token."""
    return F.when(~is_null_field(c), c)


def is_number_text(c: Column) -> Column:
    """True when the (non-null) text is a number; null stays null."""
    return c.rlike(NUMBER_PATTERN)


def number_value(c: Column) -> Column:
    """The double value of number text, else null. Infinities are kept."""
    return F.when(is_number_text(c), F.trim(c).try_cast("double"))


def finite_number_value(c: Column) -> Column:
    """The double value of number text when finite, else null."""
    v = number_value(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def flag_value(c: Column) -> Column:
    """0 or 1 when the text is a number equal to 0 or 1, else null."""
    v = number_value(c)
    return F.when(v == 0.0, F.lit(0)).when(v == 1.0, F.lit(1))


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing, as the reference data model does."""
    return F.when(~F.isnan(c), c)


def sql_text(value: str | None) -> str:
    """A string as a SQL literal."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
