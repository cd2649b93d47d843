"""Helpers for tables with hundreds of columns.

Wide projections are built as SQL strings, which takes one JVM call for the whole list where the Column
API would need several per column. Only column names and numbers are interpolated into the SQL; strings
that come from data are passed through :func:`literal`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, expr, from_json, lit, size

NUMERIC_TYPES = ("int", "bigint", "float", "double")


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns used for imputation and model input, in schema order."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype in NUMERIC_TYPES and name not in exclude
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal of the given type from a list or dict of any size."""
    return from_json(lit(json.dumps(value)), data_type)


def double_sql(value: float) -> str:
    """Format a number as an SQL double without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def number_sql(name: str) -> str:
    """Return SQL that casts a column to double, mapping NaN and non-numeric strings to null."""
    return f"nanvl(try_cast({quoted(name)} as double), null)"


def array_sql(elements: Iterable[str], element_type: str) -> str:
    """Return SQL for an array of SQL expressions, typed even when empty."""
    return f"cast(array({', '.join(elements)}) as array<{element_type}>)"


def array_of(elements: Iterable[str], element_type: str) -> Column:
    """Return :func:`array_sql` as a Column."""
    return expr(array_sql(elements, element_type))


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true for each row. Conditions must not evaluate to null."""
    # An array keeps the expression tree flat; chaining hundreds of "+" would overflow the stack.
    return size(array_remove(array_of(conditions, "boolean"), False))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} as {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )
