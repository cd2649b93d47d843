"""Pack columns into arrays, and convert between arrays and MLlib vectors."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    get,
    size,
    transform,
    unwrap_udt,
    when,
)

from riskframe.functions.columns import array_of, double_sql, number_sql, quoted
from riskframe.operators.profile import column_stats
from riskframe.schema import UNKNOWN


def to_double_array(columns: Iterable[str]) -> Column:
    """Pack the columns into an array of doubles, replacing null with NaN."""
    return array_of(
        (
            f"coalesce(cast({quoted(name)} as double), double('NaN'))"
            for name in columns
        ),
        "double",
    )


def count_nans(array_col: str) -> Column:
    """Count the NaN elements in an array of doubles."""
    return size(array_col) - size(array_remove(array_col, float("nan")))


def filled_numbers(
    fill_values: Mapping[str, float], types: Mapping[str, str]
) -> Column:
    """Pack the columns named in ``fill_values`` into an array of doubles, given the table's column ``types``.

    Nulls, NaNs, non-numeric strings and missing columns are replaced with the column's fill value.
    """

    def impute_sql(name: str, fill_value: str) -> str:
        if name not in types:
            return fill_value
        number = (
            quoted(name)
            if types[name] == "double"
            else f"try_cast({quoted(name)} as double)"
        )
        return f"nanvl(coalesce({number}, {fill_value}), {fill_value})"

    return array_of(
        (impute_sql(name, double_sql(value)) for name, value in fill_values.items()),
        "double",
    )


def to_filled_string_array(
    columns: Iterable[str], available_columns: Collection[str]
) -> Column:
    """Pack the columns into an array of strings, using ``UNKNOWN`` for nulls and missing columns."""
    string_exprs = (
        f"cast({quoted(name)} as string)" if name in available_columns else "null"
        for name in columns
    )
    return array_of(
        (f"coalesce({expr}, '{UNKNOWN}')" for expr in string_exprs), "string"
    )


def deviations(df: DataFrame) -> DataFrame:
    """Return each column's sample standard ``deviation``; exactly 0 if it has fewer than two distinct numbers."""
    deviation = when(
        col("min_value") < col("max_value"), col("stddev_value")
    ).otherwise(0.0)
    return column_stats(df).select(
        "column_no", "column_name", deviation.alias("deviation")
    )


def scaled_numbers(scales: Mapping[str, float]) -> Column:
    """Divide columns by their standard deviations without centring. A zero deviation gives 0; null and NaN give null."""

    def scale_sql(number: str, scale: float) -> str:
        return (
            f"{number} / {double_sql(scale)}"
            if scale
            else f"if({number} is null, null, 0D)"
        )

    return array_of(
        (scale_sql(number_sql(name), scale) for name, scale in scales.items()), "double"
    )


def non_zero_entries(vector_col: str) -> dict[str, Column]:
    """Extract the non-zero entries of a dense or sparse MLlib vector as ``slots`` (indices) and ``slot_values``."""
    indices, values = (unwrap_udt(vector_col)[field] for field in ("indices", "values"))
    # Dense vectors have no indices, so fall back to each value's position.
    slots = transform(
        values, lambda x, i: when(x == 0, -1).otherwise(coalesce(get(indices, i), i))
    )
    # Spark interprets the transform per element, so reuse the indices of sparse vectors with no explicit zeros.
    sparse_slots = when(~array_contains(values, 0.0), indices)
    return {
        "slots": coalesce(sparse_slots, array_remove(slots, -1)),
        "slot_values": array_remove(values, 0.0),
    }
