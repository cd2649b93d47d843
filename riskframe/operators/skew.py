"""Duplicate key detection, and a salted left join that handles skewed keys on either side.

Adaptive query execution is not enough here. It detects skew from compressed partition size, which
millions of identical rows barely affect, and it never splits the right side of a left join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from riskframe.execution import get_shuffle_partition_count
from riskframe.functions.columns import quoted
from riskframe.operators.bloom import filter_bloom_matches
from riskframe.operators.frames import create_small_dataframe

MIN_ROWS_PER_SALT = 1_000
_SALTS_PER_TASK = 4

# Maps each skewed key of a table to its number of salt buckets.
SaltCounts = Mapping[object, int]


def duplicate_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return the ``count`` of every key with two or more rows, including null."""
    return df.groupBy(key).count().filter("count > 1")


def filter_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Drop nearly all rows with a unique key using a Bloom filter, without shuffling the rows themselves."""
    return filter_bloom_matches(df, duplicate_key_counts(df, key), xxhash64(key))


def plan_salt_counts(
    df: DataFrame, key: str, counts: DataFrame | None = None
) -> SaltCounts:
    """Compute salt counts for keys exceeding a quarter of the average rows per task (at most four keys per task).

    Only the key column is read. Pass ``counts`` to reuse a precomputed :func:`duplicate_key_counts` result.
    """
    counts = duplicate_key_counts(df, key) if counts is None else counts
    rows_per_salt = max(
        MIN_ROWS_PER_SALT,
        df.count() / get_shuffle_partition_count(df.sparkSession) / _SALTS_PER_TASK,
    )
    return {
        value: math.ceil(count / rows_per_salt)
        for value, count in counts.filter(col("count") > rows_per_salt).collect()
    }


def _with_salt_count(
    df: DataFrame, key: str, salt_counts: SaltCounts, name: str
) -> DataFrame:
    """Add the salt count for each row's key, defaulting to 1 for keys that are not skewed."""
    skewed_keys_df = create_small_dataframe(
        df.sparkSession,
        salt_counts.items(),
        f"crowded_key {dict(df.dtypes)[key]}, {name} int",
    )
    joined_df = df.join(
        broadcast(skewed_keys_df), col(key).eqNullSafe(col("crowded_key")), "left"
    )
    return joined_df.drop("crowded_key").fillna(1, [name])


def _salt_rows(
    df: DataFrame, key: str, salt_counts: SaltCounts, salt_col: str
) -> DataFrame:
    """Assign salts round-robin to the rows of skewed keys, regardless of the input layout.

    Duplicate rows cannot be distinguished by content, so the salt is based on row position. Skewed rows
    are sorted first to keep positions deterministic across task retries.
    """
    annotated_df = _with_salt_count(df, key, salt_counts, "parts")
    salt = pmod(
        monotonically_increasing_id() + F.hash(spark_partition_id()), col("parts")
    ).cast("int")
    skewed_df = (
        annotated_df.filter("parts > 1")
        .sortWithinPartitions(key, *map(quoted, df.columns))
        .withColumn(salt_col, salt)
    )
    return (
        annotated_df.filter("parts = 1")
        .withColumn(salt_col, lit(0))
        .union(skewed_df)
        .drop("parts")
    )


def _replicate_for_salts(
    df: DataFrame, key: str, salt_counts: SaltCounts, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return _with_salt_count(df, key, salt_counts, f"{salt_col}s").withColumn(
        salt_col, expr(f"explode(sequence(0, {salt_col}s - 1))")
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_salt_counts: SaltCounts,
    right_salt_counts: SaltCounts | None = None,
    hash_partitions: int | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, key, "left")``, regardless of the salt counts.

    Rows with a skewed key are salted, and matching rows on the other side are replicated for every salt value.

    ``hash_partitions`` is the number of partitions needed for each partition of ``right`` to fit in memory. It
    enables a shuffle hash join, which streams ``left`` unsorted. Skewed keys on the right could make a
    partition too large, so a sort-merge join is used in that case.
    """
    salt_cols = []
    # A null key matches nothing, and Spark drops such rows from the right side before the shuffle.
    right_salt_counts = {
        value: count
        for value, count in (right_salt_counts or {}).items()
        if value is not None
    }
    if left_salt_counts:
        left = _salt_rows(left, key, left_salt_counts, "left_salt")
    if right_salt_counts:
        left = _replicate_for_salts(left, key, right_salt_counts, "right_salt")
        right = _salt_rows(right, key, right_salt_counts, "right_salt").withColumn(
            "is_matched", lit(True)
        )
        salt_cols.append("right_salt")
    if left_salt_counts:
        right = _replicate_for_salts(right, key, left_salt_counts, "left_salt").drop(
            "left_salts"
        )
        salt_cols.append("left_salt")
    if hash_partitions:
        # If the session has enough shuffle partitions, omit the count so that Spark can coalesce small ones.
        partition_args = (
            [hash_partitions]
            if hash_partitions > get_shuffle_partition_count(left.sparkSession)
            else []
        )
        left, right = (
            side.repartition(*partition_args, key, *salt_cols) for side in (left, right)
        )
    # Avoid broadcasting a side with skewed keys, which would put all of a key's matches back in one task.
    if right_salt_counts or hash_partitions:
        right = right.hint("merge" if right_salt_counts else "shuffle_hash")
    joined_df = left.join(right, [key, *salt_cols], "left")
    if right_salt_counts:
        # A key that is skewed on the right always has matches, so drop replicas that hit an empty salt bucket.
        joined_df = joined_df.filter("is_matched or right_salts = 1").drop(
            "is_matched", "right_salts"
        )
    return joined_df.drop(*salt_cols) if salt_cols else joined_df


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table that is unique on ``keys``, using null-safe matching. Scans ``df`` multiple times."""
    key = to_json(struct(*keys)).alias("lookup_key")
    keyed_df = df.select("*", key)
    keyed_lookup_df = lookup_df.select(key, *lookup_df.drop(*keys).columns)
    return salted_left_join(
        keyed_df,
        keyed_lookup_df,
        "lookup_key",
        plan_salt_counts(keyed_df, "lookup_key"),
    ).drop("lookup_key")
