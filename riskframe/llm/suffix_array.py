"""Generalized suffix array with longest common prefix (LCP) lengths, built from sorts, joins and windows.

``sequences`` has a unique numeric id ``sequence`` and an array ``symbols`` of non-negative numbers.
A task holds at most individual sequences: suffixes are never grouped by a shared prefix.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    last,
    lead,
    lit,
    posexplode,
    size,
    spark_partition_id,
    struct,
    when,
)

from riskframe.execution import get_shuffle_partition_count
from riskframe.llm.groups import (
    with_ordered_id,
    disable_broadcast,
    with_group_aggregates,
)
from riskframe.llm.workspace import Store

# Rank of positions past the end of a sequence; sorts before every symbol.
_END_SENTINEL = -1
_BLOCKS_PER_TASK = 8


def _rank_by_prefix_doubling(sequences: DataFrame, store: Store) -> DataFrame:
    """Return each suffix with its preceding symbol (``before``) and the ``ranks`` of its first 1, 2, 4, ... symbols.

    Each iteration doubles the depth by ranking pairs of a suffix's rank and the rank ``depth`` symbols ahead.
    Sequences are excluded once the depth covers them, so a few long ones do not add iterations for the rest.
    """
    offset = col("offset")
    suffixes = sequences.select(
        "sequence", "symbols", posexplode("symbols").alias("offset", "rank")
    ).select(
        "sequence",
        "offset",
        size("symbols").alias("length"),
        get("symbols", offset - 1).alias("before"),
        array("rank").alias("ranks"),
        "rank",
        coalesce(get("symbols", offset + 1), lit(_END_SENTINEL)).alias("next_rank"),
    )
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    rank_cols = ["rank", "next_rank"]
    rank_pairs = partial(with_ordered_id, order=rank_cols, name="deeper")
    depth, finished = 1, []
    while depth < max_length:
        finished.append(suffixes.filter(col("length") <= depth))
        pending = suffixes.filter(col("length") > depth)
        ranked = with_group_aggregates(
            pending, rank_cols, ["sequence", "offset"], then=rank_pairs
        )
        depth *= 2
        updates = {
            "ranks": array_append("ranks", col("deeper")),
            "rank": col("deeper"),
            "next_rank": lead("deeper", depth, _END_SENTINEL).over(sequence_window),
        }
        suffixes = store(ranked.withColumns(updates).drop("deeper"))
    return reduce(DataFrame.unionByName, finished, suffixes).select(
        "sequence", "offset", "before", "ranks"
    )


def _with_sorted_index(suffixes: DataFrame, store: Store) -> DataFrame:
    """Add each suffix's global sort ``index``. Only per-partition summaries are moved to a single partition."""
    ordered = store(
        with_ordered_id(suffixes, ["ranks", "sequence"], "serial").withColumn(
            "part", spark_partition_id()
        )
    )
    partition_stats = ordered.groupBy("part").agg(
        count("*").alias("size"), F.min("serial").alias("lowest")
    )
    shift = F.sum("size").over(Window.orderBy("part")) - col("size") - col("lowest")
    shifted = ordered.join(
        broadcast(partition_stats.select("part", shift.alias("shift"))), "part"
    )
    return shifted.select(
        *suffixes.columns, (col("serial") + col("shift")).alias("index")
    )


def _with_lcp(indexed: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute the LCP length of each suffix and its predecessor in the suffix array.

    If both are preceded by the same symbol, the LCP is one less than that of the suffix starting at that symbol.
    Only the remaining pairs are compared, up to the bound implied by their matching ranks, for O(n log n) total work
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    predecessors = indexed.select(
        (col("index") + 1).alias("index"),
        struct("sequence", "offset", "before", "ranks").alias("other"),
    )
    equal_rank_count = "size(filter(zip_with(ranks, other.ranks, (own, others) -> own = others), equal -> equal))"
    pairs = indexed.join(disable_broadcast(predecessors), "index", "left").selectExpr(
        "index",
        "struct(sequence, offset) as own",
        "struct(other.sequence, other.offset) as other",
        f"case when other is null then 0 when before = other.before then null"
        f" else shiftleft(1, {equal_rank_count}) - 1 end as at_most",
    )
    exploded = pairs.withColumn(
        "side", expr("explode(if(at_most > 0, array(own, other), array(own)))")
    )
    # Slice the prefixes before grouping them. Comparing them within the join would copy a sequence once per suffix.
    compared = (
        exploded.join(
            disable_broadcast(sequences), col("side.sequence") == col("sequence")
        )
        .selectExpr(
            "index", "own.*", "slice(symbols, side.offset + 1, at_most) as prefix"
        )
        .groupBy("index", "sequence", "offset")
        .agg(F.min("prefix").alias("lower"), F.max("prefix").alias("higher"))
        .withColumn("equal", expr("zip_with(lower, higher, (a, b) -> a <=> b)"))
        .selectExpr(
            "index",
            "sequence",
            "offset",
            "offset + array_position(equal || array(false), false) - 1 as reach",
        )
    )
    running_window = (
        Window.partitionBy("sequence")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lcp = last("reach", ignorenulls=True).over(running_window) - col("offset")
    return compared.select("index", "sequence", "offset", lcp.cast("int").alias("lcp"))


def build_suffix_array(sequences: DataFrame, store: Store) -> DataFrame:
    """Return one row per suffix with its ``sequence``, ``offset``, zero-based sort ``index`` and ``lcp``,
    the length of its longest common prefix with the previous suffix."""
    return store(
        _with_lcp(
            _with_sorted_index(_rank_by_prefix_doubling(sequences, store), store),
            sequences,
        )
    )


def repeats(suffixes: DataFrame, min_length: int, store: Store) -> DataFrame:
    """Find all occurrences of repeated substrings of at least ``min_length`` symbols.

    The occurrences of a substring form a suffix array interval in which ``lcp`` is at least ``min_length``.
    The interval's minimum ``lcp`` is the full ``length`` they all share. Each row has an occurrence's
    ``sequence`` and ``offset``, with the same fields for the first occurrence in ``first``.
    """
    num_blocks = _BLOCKS_PER_TASK * get_shuffle_partition_count(suffixes.sparkSession)
    block_size = max(1, math.ceil(suffixes.count() / num_blocks))
    interval_start = when(col("lcp") < min_length, col("index"))
    with_blocks = suffixes.withColumn("block", expr(f"index div {block_size}"))
    # An interval may span many blocks, so carry the last interval start forward from the preceding blocks.
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_starts = with_blocks.groupBy("block").agg(
        F.max(interval_start).alias("opened")
    )
    carried_starts = last_starts.select(
        "block", F.max("opened").over(preceding_window).alias("opened")
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    interval_members = with_blocks.join(broadcast(carried_starts), "block").select(
        coalesce(F.max(interval_start).over(running_window), "opened").alias(
            "interval_no"
        ),
        "sequence",
        "offset",
        "lcp",
    )
    occurrences = with_group_aggregates(
        store(interval_members),
        ["interval_no"],
        ["sequence", "offset"],
        F.min(when(col("lcp") >= min_length, col("lcp"))).alias("length"),
        F.min(struct("sequence", "offset")).alias("first"),
        then=lambda intervals: intervals.filter("length is not null"),
    )
    return occurrences.select("sequence", "offset", "length", "first")
