"""Bloom filters for pre-filtering a large table by another table's keys before either is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

# Maximum number of 64-bit cells in the filter. The table is sparse: only non-empty cells have a row.
MAX_CELLS = 2**22


def filter_bloom_matches(
    rows: DataFrame, keys_df: DataFrame, digest: Column
) -> DataFrame:
    """Return all rows whose 64-bit ``digest`` occurs in ``keys_df``, plus some false positives.

    Uses a blocked Bloom filter, so the broadcast size is bounded regardless of the size of ``keys_df``.
    The false positive rate is about 0.5% at ten million keys and increases beyond that.
    """
    return _apply_bloom_filter(rows, keys_df, digest, "left_semi")


def filter_bloom_misses(
    rows: DataFrame, keys_df: DataFrame, digest: Column
) -> DataFrame:
    """Return exactly the rows that :func:`filter_bloom_matches` excludes."""
    return _apply_bloom_filter(rows, keys_df, digest, "left_anti")


def _apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, digest: Column, how: str
) -> DataFrame:
    cell_index = digest.bitwiseAND(MAX_CELLS - 1)
    mask = lit(0)
    for shift in (40, 48, 56):
        bit_index = shiftright(digest, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = keys_df.groupBy(cell_index.alias("filter_cell")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (cell_index == col("filter_cell")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
