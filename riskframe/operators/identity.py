"""Join transactions with their device identity attributes.

Transactions have about 400 columns and both tables grow with the data, so this join is the most
expensive step of most jobs. :class:`Payments` lets each job compute only the part of the join it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.execution import (
    checkpointed,
    run_concurrently,
    get_shuffle_partition_count,
    repartition_small_input,
    stage,
)
from riskframe.functions.columns import quoted
from riskframe.operators.bloom import filter_bloom_matches, filter_bloom_misses
from riskframe.operators.skew import (
    MIN_ROWS_PER_SALT,
    SaltCounts,
    salted_left_join,
    plan_salt_counts,
    duplicate_key_counts,
)
from riskframe.schema import KEY

# When the join fans out, one staged row represents up to this many copies.
_COPIES_PER_ROW = 10_000

# Maximum number of duplicate keys to broadcast with their counts; this uses about as much memory as a Bloom filter.
_BROADCAST_KEYS = 1_000_000

# Target rows per task from either side of the wide join: few enough to hash, or to sort for a partitioned write.
_ROWS_PER_JOIN_TASK = 100_000

Transformation = Callable[[DataFrame], DataFrame]


class _KeyCounts(NamedTuple):
    """Join key statistics: duplicate keys and their number, salt counts, maximum rows per key and total rows."""

    repeats: DataFrame
    repeated_keys: int
    splits: SaltCounts
    most_rows: int
    all_rows: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> _KeyCounts:
        duplicates = checkpointed(duplicate_key_counts(df, key))
        num_duplicate_keys, max_rows_per_key = duplicates.agg(
            count("*"), coalesce(F.max("count"), lit(1))
        ).first()
        salt_counts = (
            plan_salt_counts(df, key, duplicates)
            if max_rows_per_key > MIN_ROWS_PER_SALT
            else {}
        )
        return cls(
            duplicates, num_duplicate_keys, salt_counts, max_rows_per_key, df.count()
        )


@dataclass(frozen=True)
class Payments:
    """Transactions left-joined with identities: one row per transaction row and matching identity row.

    If ``identities`` is omitted, the transactions are treated as already joined, so any DataFrame can be passed.
    """

    transactions: DataFrame
    identities: DataFrame | None = None
    key: str = KEY

    @cached_property
    def identity_columns(self) -> list[str]:
        """The columns that the join adds."""
        return (
            []
            if self.identities is None
            else [name for name in self.identities.columns if name != self.key]
        )

    @property
    def types(self) -> dict[str, str]:
        """The data type of each joined column, in schema order."""
        return dict(
            self.transactions.dtypes
            + ([] if self.identities is None else self.identities.dtypes)
        )

    @cached_property
    def _keys(self) -> list[_KeyCounts]:
        tables = (df for df in (self.transactions, self.identities) if df is not None)
        jobs = [partial(_KeyCounts.of, df, self.key) for df in tables]
        return run_concurrently(self.transactions.sparkSession, jobs)

    @property
    def most_rows_per_key(self) -> int:
        """An upper bound on the number of joined rows per key."""
        return math.prod(stats.most_rows for stats in self._keys)

    def joined(
        self, before_join: Transformation | None = None, even_tasks: bool = False
    ) -> DataFrame:
        """Return the joined rows. ``before_join`` can filter the transactions or pack them into fewer columns.

        Sorting the wide rows would spill to disk, so this uses a hash join with identities as the build side and
        scales the partition count with table size. Skewed keys in either table are salted.

        If most transactions have no identity, only the candidate matches are shuffled. ``even_tasks`` shuffles
        all rows to balance the partitions, which helps when they will be cached or are expensive to process.
        """
        df = before_join(self.transactions) if before_join else self.transactions
        if self.identities is None:
            return df
        transaction_stats, identity_stats = self._keys
        if even_tasks or not self._most_can_stay:
            return self._with_identities(
                df,
                max(transaction_stats.all_rows, identity_stats.all_rows)
                // _ROWS_PER_JOIN_TASK
                + 1,
            )
        key_hash = xxhash64(self.key)
        candidates = filter_bloom_matches(df, self.identities, key_hash)
        joined = self._with_identities(
            candidates, identity_stats.all_rows // _ROWS_PER_JOIN_TASK + 1
        )
        return joined.unionByName(
            filter_bloom_misses(df, self.identities, key_hash), allowMissingColumns=True
        )

    @cached_property
    def _most_can_stay(self) -> bool:
        """Whether enough rows can skip the shuffle to justify scanning the transactions twice.

        Equal keys only hash equally if their types match, and a table with few row groups is shuffled anyway.
        """
        transaction_stats, identity_stats = self._keys
        return (
            transaction_stats.all_rows
            > max(2 * identity_stats.all_rows, _ROWS_PER_JOIN_TASK)
            and self.transactions.select(self.key).dtypes
            == self.identities.select(self.key).dtypes
            and repartition_small_input(self.transactions) is self.transactions
        )

    def _with_identities(
        self, rows: DataFrame, hash_partitions: int | None = None
    ) -> DataFrame:
        transaction_stats, identity_stats = self._keys
        return salted_left_join(
            rows,
            self.identities,
            self.key,
            transaction_stats.splits,
            identity_stats.splits,
            hash_partitions,
        )

    def select(self, *columns: str) -> DataFrame:
        """Select a few joined columns. The rows are narrow, so Spark chooses the join strategy by table size."""
        transaction_columns = [
            quoted(name)
            for name in self.transactions.columns
            if name == self.key or name in columns
        ]
        df = self.transactions.selectExpr(*transaction_columns)
        return (
            df if self.identities is None else self._with_identities(df)
        ).selectExpr(*map(quoted, columns))

    def per_column(
        self, summarise: Transformation, shared: Sequence[str] = ()
    ) -> DataFrame:
        """Summarise each joined column independently, without shuffling the transactions.

        ``summarise`` is applied separately to the transaction columns and the identity columns, and the results
        are unioned. Both inputs have one row per joined row and include the ``shared`` transaction columns.
        """
        if self.identities is None:
            return summarise(self.transactions)
        identity_df = self.select(*shared, *self.identity_columns)
        return summarise(self._multiplied_transactions).union(summarise(identity_df))

    @cached_property
    def _multiplied_transactions(self) -> DataFrame:
        """The transaction columns of the join, with rows replicated to match the join's fan-out.

        If there are few duplicate keys and none is skewed, rows are replicated map-side. Otherwise, or if broadcast
        joins are disabled, a one-off extra pass shuffles only the rows whose key has multiple identity rows.
        """
        transaction_stats, identity_stats = self._keys
        if identity_stats.most_rows == 1:
            return self.transactions
        broadcast_enabled = not self.transactions.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        if (
            broadcast_enabled
            and identity_stats.repeated_keys <= _BROADCAST_KEYS
            and not identity_stats.splits
        ):
            with_counts = self.transactions.join(
                broadcast(identity_stats.repeats), self.key, "left"
            )
            replicated = with_counts.withColumn(
                "count", F.expr("explode_outer(array_repeat(0, int(count)))")
            )
            return replicated.selectExpr(*map(quoted, self.transactions.columns))
        candidates = filter_bloom_matches(
            self.transactions,
            identity_stats.repeats,
            xxhash64(col(self.key).cast("string")),
        )
        with_counts = salted_left_join(
            candidates, identity_stats.repeats, self.key, transaction_stats.splits
        )
        runs = with_counts.withColumn(
            "first_copy", F.expr(f"explode(sequence(1L, count - 1, {_COPIES_PER_ROW}))")
        )
        if identity_stats.splits:
            runs = runs.repartition(get_shuffle_partition_count(runs.sparkSession))
        copies = F.expr(
            f"explode(array_repeat(0, int(least(count - first_copy, {_COPIES_PER_ROW}))))"
        )
        extra_rows = (
            stage(runs).withColumn("first_copy", copies).drop("count", "first_copy")
        )
        return self.transactions.unionByName(extra_rows)


def join_coverage(
    transactions: DataFrame, identities: DataFrame, key: str = KEY
) -> DataFrame:
    """Return a one-row summary of the join's matched, unmatched and orphan rows and fan-out, using only key counts."""
    transaction_count = col("payments")
    identity_count = col("facts")
    keys = transactions.select(
        key, lit(1).alias("payments"), lit(0).alias("facts")
    ).union(identities.select(key, lit(0), lit(1)))
    key_counts = keys.groupBy(key).agg(
        F.sum(transaction_count).alias("payments"), F.sum(identity_count).alias("facts")
    )
    is_matched = col(key).isNotNull() & (transaction_count > 0) & (identity_count > 0)
    metrics = {
        "transaction_rows": transaction_count,
        "identity_rows": identity_count,
        "matched_rows": when(is_matched, transaction_count),
        "unmatched_rows": when(~is_matched, transaction_count),
        "orphan_rows": when(~is_matched, identity_count),
        "multiplying_ids": when(is_matched & (identity_count > 1), 1),
        "joined_rows": when(is_matched, transaction_count * identity_count).otherwise(
            transaction_count
        ),
    }
    return key_counts.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )
