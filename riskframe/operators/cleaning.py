"""Drop sparse columns and impute missing values, each in a single projection."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame

from riskframe.execution import checkpointed
from riskframe.functions.columns import (
    count_true,
    double_sql,
    number_sql,
    numeric_columns,
    quoted,
    replace_columns,
    text_columns,
)
from riskframe.functions.features import build_features_from_columns
from riskframe.operators.identity import Payments
from riskframe.operators.profile import (
    column_medians,
    column_modes,
    add_missing_column_rows,
    value_counts,
)
from riskframe.schema import UNKNOWN

# A column is dropped when its null fraction is strictly greater than this threshold.
MAX_NULL_SHARE = 0.80

_FLOATING_TYPES = ("float", "double")
_MAX_EXACT_DOUBLE_INT = 2**53


def find_sparse_columns(
    null_shares: Mapping[str, float],
    max_null_share: float = MAX_NULL_SHARE,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the columns whose null fraction exceeds the threshold, except those in ``exclude``."""
    return [
        name
        for name, share in null_shares.items()
        if share > max_null_share and name not in exclude
    ]


def _text_fill_expressions(df: DataFrame) -> dict[str, str]:
    return {name: f"coalesce({quoted(name)}, '{UNKNOWN}')" for name in text_columns(df)}


def _number_fill_expressions(
    df: DataFrame, fill_values: Mapping[str, float]
) -> dict[str, str]:
    def build_fill_sql(name: str, data_type: str) -> str:
        number = (
            fill_values[name]
            if isinstance(fill_values[name], int)
            else double_sql(fill_values[name])
        )
        value_sql = f"{data_type}({number})"
        coalesce_sql = f"coalesce({quoted(name)}, {value_sql})"
        return (
            f"nanvl({coalesce_sql}, {value_sql})"
            if data_type in _FLOATING_TYPES
            else coalesce_sql
        )

    return {
        name: build_fill_sql(name, data_type)
        for name, data_type in df.dtypes
        if name in fill_values
    }


def fill_text(df: DataFrame) -> DataFrame:
    """Replace nulls in every string column with ``UNKNOWN``, leaving empty strings unchanged."""
    return replace_columns(df, _text_fill_expressions(df))


def fill_numbers(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN in the given columns, preserving each column's type."""
    return replace_columns(df, _number_fill_expressions(df, fill_values))


def fill_missing_values(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Combine :func:`fill_text` and :func:`fill_numbers` in a single projection."""
    return replace_columns(
        df, _text_fill_expressions(df) | _number_fill_expressions(df, fill_values)
    )


def nans_to_null(df: DataFrame, count_as: str) -> DataFrame:
    """Replace every NaN with null, and add a ``count_as`` column with the number of replacements per row."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in _FLOATING_TYPES
    ]
    with_counts = df.withColumn(
        count_as, count_true(f"isnan({quoted(name)})" for name in float_columns)
    )
    return replace_columns(
        with_counts,
        {
            name: f"if(isnan({quoted(name)}), null, {quoted(name)})"
            for name in float_columns
        },
    )


def count_missing_texts(columns: Iterable[str]) -> Column:
    """Count the nulls per row across the given string columns."""
    return count_true(f"{quoted(name)} is null" for name in columns)


def count_missing_numbers(columns: Iterable[str]) -> Column:
    """Count the null or NaN values per row across the given numeric columns."""
    return count_true(f"{number_sql(name)} is null" for name in columns)


def collect_medians(
    number_counts: DataFrame, columns: Iterable[str]
) -> dict[str, float]:
    """Collect each column's exact lower median from its value counts, defaulting to 0 if it has no values."""
    medians = {
        row.column_name: row.median_value
        for row in column_medians(number_counts).collect()
    }
    return {name: medians.get(name, 0.0) for name in columns}


def refit_large_integer_medians(
    medians: Mapping[str, float],
    dtypes: Mapping[str, str],
    select_columns: Callable[..., DataFrame],
) -> dict[str, float | int]:
    """Recompute bigint medians that may have lost precision as doubles, reading the data via ``select_columns``."""
    refit_columns = [
        name
        for name, median in medians.items()
        if dtypes[name] == "bigint" and abs(median) >= _MAX_EXACT_DOUBLE_INT
    ]
    if not refit_columns:
        return dict(medians)
    return {
        **medians,
        **collect_medians(
            checkpointed(
                value_counts(select_columns(*refit_columns), refit_columns, "bigint")
            ),
            refit_columns,
        ),
    }


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Compute the median fill values for :func:`fill_numbers` in one pass over the data."""
    medians = collect_medians(
        checkpointed(value_counts(df, columns, "double")), columns
    )
    return refit_large_integer_medians(medians, dict(df.dtypes), lambda *_: df)


def compute_medians_and_modes(
    payments: Payments, exclude: Collection[str] = ()
) -> DataFrame:
    """Compute each joined column's ``value_count`` and exact ``median_value`` (numeric) or ``mode_text`` (string)."""
    number_counts = payments.per_column(
        lambda df: value_counts(df, numeric_columns(df, exclude), "double")
    )
    text_counts = payments.per_column(
        lambda df: value_counts(df, text_columns(df), "string")
    )
    stats = column_medians(checkpointed(number_counts)).unionByName(
        column_modes(text_counts), allowMissingColumns=True
    )
    return add_missing_column_rows(
        stats,
        [name for name in payments.types if name not in exclude],
        zero=["value_count"],
    )


def add_features(df: DataFrame) -> DataFrame:
    """Add the twelve engineered features, using whichever source columns are available."""
    return df.withColumns(build_features_from_columns(df.columns))
