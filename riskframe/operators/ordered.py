"""Running totals, ranks and medians within groups of any size.

A plain window shuffles a whole group to one task, so it is used only when a row count shows the table
is small. Otherwise each group is range-partitioned into blocks by its sort order. Only the per-block
sums are combined in one task, to compute each block's starting offset; the rows themselves are windowed
per block. Results are exact and independent of the block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    first,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    transform,
)

from riskframe.execution import checkpointed, get_shuffle_partition_count
from riskframe.functions.columns import literal

BLOCK = "block_no"
MAX_UNSPLIT_ROWS = 150_000

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 20_000
_SAMPLED_ROWS_PER_BLOCK = 100
_STEPS_PER_PART = 10


def quantile_boundaries(column: Column | str, num_buckets: int) -> Column:
    """Build an aggregate returning distinct boundaries that split a column into roughly equal-sized buckets.

    Boundaries are picked from a finer set of quantiles, so that a very frequent value takes only one of them.
    """
    steps = _STEPS_PER_PART * num_buckets
    probabilities = literal([step / steps for step in range(1, steps)], "array<double>")
    candidates = array_distinct(percentile_approx(column, probabilities, steps))

    def downsample(values: Column) -> Column:
        return F.filter(
            values,
            lambda _, index: index.cast("bigint") * num_buckets % size(values)
            < num_buckets,
        )

    return transform(array(candidates), downsample)[0]


def assign_quantile_blocks(
    df: DataFrame,
    column: str,
    cuts_from: DataFrame | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add a block number by bucketing a numeric column at its quantiles. Small tables are returned unchanged.

    ``cuts_from`` is a cheaper DataFrame with the same values, such as the input of an aggregation.
    """
    values = (df if cuts_from is None else cuts_from).select(column)
    row_count = values.count()
    if row_count <= MAX_UNSPLIT_ROWS:
        return df
    # Boundaries can be approximate. Sampling keeps the quantile sketches small, as a single task merges them.
    num_blocks = min(
        _BLOCKS_PER_TASK * get_shuffle_partition_count(df.sparkSession), _MAX_BLOCKS
    )
    sample = values.sample(
        min(1.0, _SAMPLED_ROWS_PER_BLOCK * num_blocks / row_count), seed=0
    )
    splits = sample.agg(quantile_boundaries(column, num_blocks)).first()[0]
    blocks = Bucketizer(
        splits=sorted({-math.inf, *splits, math.inf}), inputCol=column, outputCol=BLOCK
    ).transform(df)
    return blocks.withColumn(BLOCK, col(BLOCK).cast("int") * (-1 if descending else 1))


def _with_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{kind}_{name}": F.sum(name).over(frames[kind])
            for kind in frames
            for name in measures
        }
    )


def block_offsets(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return, per group and block, each measure's sum over the preceding blocks and its ``total_<measure>``."""
    sums = df.groupBy(*keys, BLOCK).agg(*(F.sum(name).alias(name) for name in measures))
    offsets = (f"running_{name} - {name} as {name}" for name in measures)
    totals = (f"total_{name}" for name in measures)
    return _with_window_sums(sums, keys, [BLOCK], measures).selectExpr(
        *keys, BLOCK, *offsets, *totals
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<measure>``, up to and including the current row, and the group's ``total_<measure>``.

    Unless its groups are known to be small, ``df`` needs a block number that increases with ``order``.
    """
    if BLOCK not in df.columns:
        return _with_window_sums(df, keys, order, measures)
    # Prepend each block's offset as an extra row to avoid a join or broadcast.
    offset_rows = block_offsets(df, keys, measures).withColumn("is_lead", lit(True))
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(desc("is_lead"), *order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = df.unionByName(offset_rows, allowMissingColumns=True).select(
        *df.columns,
        "is_lead",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in measures
        ),
        *(
            first(f"total_{name}").over(running_window).alias(f"total_{name}")
            for name in measures
        ),
    )
    return totals.filter("is_lead is null").drop("is_lead", BLOCK)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add 1-based row numbers per group for any sort order, including strings and ties. Scans ``df`` more than once."""
    partitioned = df
    if df.count() > MAX_UNSPLIT_ROWS:
        # Every action resamples the range boundaries, so checkpoint to keep the block assignment stable.
        partitioned = checkpointed(
            df.repartitionByRange(*keys, *order).withColumn(BLOCK, spark_partition_id())
        )
    numbered = running_totals(
        partitioned.withColumn("one", lit(1)), keys, order, ["one"]
    )
    return numbered.select(*df.columns, col("running_one").alias(name))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in every input
    partition before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def lower_medians(
    counts: DataFrame, keys: Sequence[str], cuts_from: DataFrame | None = None
) -> DataFrame:
    """Compute exact medians from a frequency table of ``value`` and ``row_count`` that has no nulls or NaN.

    Returns each group's ``value_count`` n and its ``median_value``, the value at rank ceil(n/2).
    """
    totals = running_totals(
        assign_quantile_blocks(counts, "value", cuts_from),
        keys,
        ["value"],
        ["row_count"],
    )
    medians = totals.filter(
        "(total_row_count + 1) div 2 between running_row_count - row_count + 1 and running_row_count"
    )
    return medians.selectExpr(
        *keys, "total_row_count as value_count", "value as median_value"
    )
