"""Aggregations, joins, row numbering and sampling for heavily skewed groups.

Each row gets a salt derived from ``salt_cols``, whose values should vary within a group. Rows are shuffled by
group key and salt, so no task processes an entire hot group and hot keys need not be detected in advance.
Keys must not be null; wrap nullable keys in a struct.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from riskframe.execution import get_shuffle_partition_count
from riskframe.llm.workspace import materialize
from riskframe.operators.frames import create_small_dataframe

_SALT, _DRAW = "salt", "order_draw"

# Each group's aggregate row lists the salts in use; this limits that list to a few kilobytes.
_MAX_LISTED_SALTS = 2048
_BLOCKS_PER_TASK = 4
# A single task can easily handle this many tied rows.
_SMALL_TIE_COUNT = 1000
_SAMPLE_MARGIN = 2


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, so that neither side is broadcast.

    Spark estimates size from the files on disk, but intermediate tables can be 50 times larger once decompressed.
    """
    return df.hint("merge")


def _with_salt(
    rows: DataFrame, salt_cols: Sequence[str], num_salts: Column | int
) -> DataFrame:
    return rows.withColumn(_SALT, (uniform(*salt_cols) * num_salts).cast("int"))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    *aggregates: Column,
    then: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Join each group's aggregates back to its rows. Scans ``rows`` twice.

    ``then`` may filter, extend or join the aggregated DataFrame; dropping a group also drops its rows.
    Aggregates are replicated only to the salts their group uses, which avoids inflating small groups.
    """
    salted = _with_salt(
        rows,
        salt_cols,
        min(get_shuffle_partition_count(rows.sparkSession), _MAX_LISTED_SALTS),
    )
    groups = then(
        salted.groupBy(*keys).agg(collect_set(_SALT).alias(_SALT), *aggregates)
    )
    return salted.join(
        disable_broadcast(groups.withColumn(_SALT, explode(_SALT))), [*keys, _SALT]
    ).drop(_SALT)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to a ``lookup`` table of any size, salting the join keys to handle skew in ``rows``."""
    return with_group_aggregates(
        rows,
        keys,
        salt_cols,
        then=lambda groups: groups.join(disable_broadcast(lookup), list(keys)),
    )


def with_ordered_id(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add an id that increases with ``order``, possibly with gaps. Rows must be unique on those columns."""
    return rows.orderBy(*order).withColumn(name, monotonically_increasing_id())


def _with_uniform_draw(
    rows: DataFrame, salt_cols: Sequence[str], total_blocks: int
) -> DataFrame:
    """Add a :func:`uniform` draw. Rows with equal ``salt_cols`` share a draw unless they could overflow a block.

    At most ``total_blocks`` values can each fill a block, which bounds the data collected to the driver. Their
    rows are redrawn by position and materialized, so that the draws are stable across reads and task retries.
    """
    with_draws = rows.withColumn(_DRAW, uniform(*salt_cols))
    ties = with_draws.groupBy(_DRAW).count().filter(col("count") > _SMALL_TIE_COUNT)
    hot_values = [
        row[_DRAW]
        for row in ties.orderBy(desc("count"), _DRAW).limit(total_blocks).collect()
    ]
    if not hot_values:
        return with_draws
    is_hot = col(_DRAW).isin(hot_values)
    redrawn = with_draws.filter(is_hot).withColumn(
        _DRAW, uniform(_DRAW, monotonically_increasing_id())
    )
    return with_draws.filter(~is_hot).unionByName(materialize(redrawn))


def with_group_row_number(
    rows: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    name: str,
    group_sizes: Mapping[int, float],
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, in a pseudorandom order derived from ``salt_cols``.

    ``group_sizes`` maps every group to its approximate size, in any unit. Each group is split along that order
    into a proportional number of blocks, and only the block counts are combined. Large sets of rows with equal
    ``salt_cols`` are spread across their group in a way that depends on input partitioning. Scans ``rows`` three times.
    """
    spark = rows.sparkSession
    total_size = sum(group_sizes.values())
    total_blocks = _BLOCKS_PER_TASK * get_shuffle_partition_count(spark)
    block_counts = (
        (group, math.ceil(total_blocks * size / total_size))
        for group, size in group_sizes.items()
    )
    block_lookup = broadcast(
        create_small_dataframe(spark, block_counts, f"{key} bigint, blocks int")
    )
    with_blocks = _with_uniform_draw(rows, salt_cols, total_blocks).join(
        block_lookup, key
    )
    salted = with_blocks.withColumn(
        _SALT, (col(_DRAW) * col("blocks")).cast("int")
    ).drop("blocks")
    preceding_count = F.sum("count").over(Window.partitionBy(key).orderBy(_SALT)) - col(
        "count"
    )
    offsets = (
        salted.groupBy(key, _SALT)
        .count()
        .select(key, _SALT, preceding_count.alias(name))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, _SALT).orderBy(_DRAW, *salt_cols)
    )
    return (
        salted.join(disable_broadcast(offsets), [key, _SALT])
        .withColumn(name, col(name) + row_number - 1)
        .drop(_SALT, _DRAW)
    )


def bounded_sample(rows: DataFrame, limit: int, hash_cols: Sequence[str]) -> DataFrame:
    """Return up to ``limit`` rows with the lowest hash of ``hash_cols``. The sample is the same on any cluster."""
    fraction = _SAMPLE_MARGIN * limit / max(rows.count(), 1)
    return (
        rows.filter(uniform(*hash_cols) < fraction)
        .orderBy(uniform(*hash_cols))
        .limit(limit)
    )
