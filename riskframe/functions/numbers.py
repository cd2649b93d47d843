"""Strict numeric parsing, and arithmetic that is safe in ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nanvl,
    regexp_extract,
    repeat,
    rtrim,
    try_divide,
    when,
)

# Spark's casts also accept "NaN", "Infinity", "1d" and hexadecimal, so strings are validated before casting.
INTEGER_TEXT = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_TEXT = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DECIMAL_PARTS = r"\A *+([+-]?)([0-9]*+)\.?+([0-9]*+)[eE]?([+-]?[0-9]*+)"
_BIGINT_DIGITS = 19


def nan_to_null(number: Column | str) -> Column:
    """Return the number as a double, replacing NaN with null."""
    return nanvl(number, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal string, such as `` -1.5e3``, as a double. Return null for anything else."""
    value = when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return nan_to_null(value % math.inf)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null for other input or on 64-bit overflow."""
    return when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal string with a 64-bit integer value (``7``, ``7.0``, ``7e2``) as an exact bigint, else null.

    Works on the digits directly, since rounding would make ``1e-400`` an integer and lose precision on large ones.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = power + length(integer_part) - length(digits)
    expanded = concat(
        sign, digits, repeat(lit("0"), trailing_zeros.try_cast("int"))
    ).try_cast("bigint")
    value = when(digits == "", 0).when(
        trailing_zeros.between(0, _BIGINT_DIGITS), expanded
    )
    return coalesce(parse_integer(text), when(text.rlike(DECIMAL_TEXT), value))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, total)
