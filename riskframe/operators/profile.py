"""Column profiling for wide tables.

Rows are unpivoted to long format and grouped by column position. Values are aggregated map-side,
so only per-column state is shuffled, and the query plan stays small however wide the table is.
Columns are scanned in batches, so the table should come from a columnar source.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bround,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.functions.columns import (
    NUMERIC_TYPES,
    array_of,
    array_sql,
    literal,
    number_sql,
    numeric_columns,
    quoted,
    text_columns,
)
from riskframe.functions.numbers import nan_to_null, percent
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.ordered import lower_medians
from riskframe.operators.skew import filter_duplicate_candidates

# Above 100 columns Spark disables vectorized reads and whole-stage codegen, and above 128 groups per task sketches
# fall back to sort-based aggregation. Batching columns also lets several cores read a single row group.
COLUMNS_PER_SCAN = 88

# Sketch sizes for a rank error of about 0.04% of the values, and a standard error under 1% in distinct counts.
MEDIAN_SKETCH_SIZE = 8_192
CARDINALITY_LOG2_BUCKETS = 14


def _unpivot(
    df: DataFrame,
    exprs: Sequence[str],
    value_type: str,
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot ``df`` to one row per input row and SQL expression, with the expression's ``position`` and ``value``.

    The expressions in ``carry`` are evaluated once per input row and passed through as named columns.
    """
    carry = carry or {}
    passthrough = [f"{expression} as {name}" for name, expression in carry.items()]
    num_scans = math.ceil(len(exprs) / COLUMNS_PER_SCAN) or 1
    boundaries = [scan * len(exprs) // num_scans for scan in range(num_scans + 1)]
    batches = (
        df.selectExpr(
            *passthrough,
            f"{start} as start",
            f"{array_sql(exprs[start:end], value_type)} as values",
        )
        for start, end in pairwise(boundaries)
    )
    exploded = reduce(DataFrame.union, batches).selectExpr(
        *carry, "start", "posexplode_outer(values)"
    )
    return exploded.filter("pos >= 0").selectExpr(
        *carry, "start + pos as position", "col as value"
    )


def _column_name(columns: Iterable[str]) -> Column:
    return get(literal(list(columns), "array<string>"), "position").alias("column_name")


def column_catalog(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame of 1-based ``column_no``, ``column_name``, ``data_type`` and ``kind``.

    The kind is ``numeric``, ``text`` or, for columns that no model can use, ``other``.
    """
    kinds = dict.fromkeys(NUMERIC_TYPES, "numeric") | {"string": "text"}
    rows = [
        (i, name, data_type, kinds.get(data_type, "other"))
        for i, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "column_no int, column_name string, data_type string, kind string",
    )


def add_missing_column_rows(
    summary: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each column missing from a per-column summary, filling the counts listed in ``zero`` with 0."""
    names = create_small_dataframe(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names.join(summary, "column_name", "left").fillna(0, list(zero))


def _null_stat_columns(row_count: Column, non_null_count: Column) -> list[Column]:
    null_count = row_count - non_null_count
    return [
        row_count.alias("row_count"),
        null_count.alias("null_count"),
        (null_count / greatest(row_count, lit(1))).alias("null_share"),
        bround(percent(null_count, row_count), 2).alias("null_pct"),
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """Compute each column's ``row_count``, ``null_count``, ``null_share`` and ``null_pct``.

    NaN and empty strings do not count as null.
    """
    non_null = _unpivot(
        df,
        [f"count({quoted(name)})" for name in df.columns],
        "bigint",
        {"row_count": "count(*)"},
    )
    return non_null.select(
        _column_name(df.columns), *_null_stat_columns(col("row_count"), col("value"))
    )


def rank_by_nulls(null_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank the output of :func:`null_counts` by descending rounded percentage, breaking ties by column order."""
    column_no = array_position(
        literal(list(columns), "array<string>"), col("column_name")
    )
    # An unpartitioned window is safe here: there is only one row per profiled column.
    ranked = null_stats.withColumn(
        "report_rank", row_number().over(Window.orderBy(desc("null_pct"), column_no))
    )
    return ranked.selectExpr(
        "column_name",
        "null_count as missing_count",
        "null_pct as missing_pct",
        "report_rank",
    )


def column_stats(df: DataFrame) -> DataFrame:
    """Extend :func:`column_catalog` with the :func:`null_counts` metrics and summary statistics, in one pass.

    Numeric columns get ``mean_value``, ``stddev_value``, ``min_value``, ``max_value`` and ``number_sum``,
    ignoring null and NaN. Text columns get their total ``text_length``.
    """

    def value_or_length_sql(name: str, data_type: str) -> str:
        return (
            f"double({quoted(name)})"
            if data_type in NUMERIC_TYPES
            else f"double(length(string({quoted(name)})))"
        )

    numeric_aggregates = {
        "mean_value": "try_divide(sum(number), count(number))",
        "stddev_value": "stddev_samp(number)",
        "min_value": "min(number)",
        "max_value": "max(number)",
    }
    aggregates = {"filled": "count(*)", "total": "sum(number)", **numeric_aggregates}
    stats = (
        _unpivot(df, [value_or_length_sql(*column) for column in df.dtypes], "double")
        .filter("value is not null")
        .withColumn("number", nan_to_null("value"))
        .groupBy(expr("position + 1 as column_no"))
        .agg(
            *(
                expr(f"{expression} as {name}")
                for name, expression in aggregates.items()
            )
        )
    )
    catalog = column_catalog(df)
    joined = catalog.join(stats, "column_no", "left").withColumn(
        "rows", df.agg(count("*")).scalar()
    )
    return joined.select(
        *catalog.columns,
        *_null_stat_columns(col("rows"), zeroifnull("filled")),
        *(
            expr(f"if(kind = 'numeric', {name}, null) as {name}")
            for name in numeric_aggregates
        ),
        expr("if(kind = 'numeric', zeroifnull(total), null) as number_sum"),
        expr("if(kind = 'text', bigint(zeroifnull(total)), null) as text_length"),
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    carry: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
    count_nulls: bool = False,
) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and ``value``.

    Nulls are counted only if ``count_nulls`` is set. Additional ``aggregates`` may reference the columns in ``carry``.
    """
    exprs = {name: f"cast({quoted(name)} as {value_type})" for name in columns}
    return expression_counts(
        df, exprs, value_type, {name: name for name in carry}, aggregates, count_nulls
    )


def expression_counts(
    df: DataFrame,
    exprs: Mapping[str, str],
    value_type: str,
    carry: Mapping[str, str] | None = None,
    aggregates: Sequence[Column] = (),
    count_nulls: bool = False,
) -> DataFrame:
    """Compute :func:`value_counts` for named SQL expressions, avoiding a projection of the whole wide table."""
    long_df = _unpivot(df, list(exprs.values()), value_type, carry)
    # Also group by the hash: integer-valued doubles all end in zero bits and would collide in Spark's fast hash map.
    counts = (
        (long_df if count_nulls else long_df.filter("value is not null"))
        .groupBy("position", F.hash("value"), "value")
        .agg(count("*").alias("row_count"), *aggregates)
    )
    return counts.select(_column_name(exprs), *counts.columns[2:])


def column_medians(number_counts: DataFrame) -> DataFrame:
    """Compute the exact ``median_value`` and ``value_count`` of each column with at least one non-NaN value.

    Takes the :func:`value_counts` of numeric columns and scans them more than once, so cache or checkpoint them.
    """
    return lower_medians(number_counts.filter("not isnan(value)"), ["column_name"])


def column_modes(text_counts: DataFrame) -> DataFrame:
    """Compute each text column's mode from :func:`value_counts`, breaking ties by the smallest value."""
    mode = F.min(struct(-col("row_count"), "value"))["value"]
    return text_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("value_count"), mode.alias("mode_text")
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Compute each text column's non-null, distinct and empty counts, min and max values, and maximum length."""
    columns = text_columns(df)
    summary = (
        value_counts(df, columns, "string")
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("value_count"),
            count("*").alias("distinct_count"),
            F.sum(when(col("value") == "", col("row_count"))).alias("empty_count"),
            F.min("value").alias("min_text"),
            F.max("value").alias("max_text"),
            F.max(length("value")).alias("max_length"),
        )
    )
    return add_missing_column_rows(
        summary, columns, zero=("value_count", "distinct_count", "empty_count")
    )


def _aggregate_sketches(
    long_df: DataFrame, columns: Sequence[str], estimate: Column
) -> DataFrame:
    sketches = (
        long_df.filter("value is not null")
        .groupBy("position")
        .agg(count("*").alias("value_count"), estimate)
    )
    return sketches.select(_column_name(columns), *sketches.columns[1:])


def approximate_medians(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Estimate each numeric column's ``median_value`` as one of its observed values, with a rank error within 0.1%."""
    columns = numeric_columns(df, exclude)
    sketch = kll_sketch_agg_double("value", MEDIAN_SKETCH_SIZE)
    median = kll_sketch_get_quantile_double(sketch, lit(0.5)).alias("median_value")
    medians = _aggregate_sketches(
        _unpivot(df, [number_sql(name) for name in columns], "double"), columns, median
    )
    return add_missing_column_rows(medians, columns, zero=["value_count"])


def approximate_cardinalities(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``value_count`` and estimate ``approx_distinct`` with a fixed-size HLL sketch."""
    hashes = [
        f"if({quoted(name)} is null, null, xxhash64({quoted(name)}))"
        for name in df.columns
    ]
    distinct = hll_sketch_estimate(
        hll_sketch_agg("value", CARDINALITY_LOG2_BUCKETS)
    ).alias("approx_distinct")
    estimates = _aggregate_sketches(
        _unpivot(df, hashes, "bigint"), df.columns, distinct
    )
    return add_missing_column_rows(
        estimates, df.columns, zero=["value_count", "approx_distinct"]
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ``distinct_rows`` and ``duplicate_rows``.

    Rows sharing a key are compared by a 128-bit fingerprint, so 24 bytes per row are shuffled rather
    than the whole table. Null equals null, NaN equals NaN, and strings are compared exactly.
    """
    # Arrays are hashed in a loop; hundreds of separate columns would generate a method too large to compile.
    arrays_by_type = (
        array_of(
            (
                quoted(name)
                for name, column_type in df.dtypes
                if column_type == data_type
            ),
            data_type,
        )
        for data_type in sorted({data_type for _, data_type in df.dtypes})
    )
    # Hash functions skip nulls, so a null mask has to be hashed as well.
    null_mask = array_of((f"{quoted(name)} is null" for name in df.columns), "boolean")
    candidates = filter_duplicate_candidates(df, key).select(
        key, struct(null_mask, *arrays_by_type).alias("row")
    )
    fingerprint_counts = candidates.groupBy(
        key, xxhash64("row"), xxhash64(lit(1), "row")
    ).count()
    return (
        fingerprint_counts.groupBy(key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .withColumn("duplicate_rows", expr("row_count - distinct_rows"))
    )


def table_shape(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the table's ``column_count`` and ``duplicate_rows``, the number of redundant exact copies."""
    duplicates = zeroifnull(F.sum("duplicate_rows")).alias("duplicate_rows")
    return repeated_keys(df, key).agg(
        lit(len(df.columns)).alias("column_count"), duplicates
    )
