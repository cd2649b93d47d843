"""Assign records to shards using weighted rendezvous hashing.

Each (key, shard) pair gets a score that depends only on that pair, and the key goes to the highest-scoring
shard. Adding a shard therefore moves records only into it, and removing one moves only its own records.
Scoring as ``weight / -ln(u)`` gives each shard a fraction of the keys proportional to its weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, log, struct, transform, xxhash64

from riskframe.functions.columns import literal, quoted
from riskframe.llm.groups import with_group_row_number, uniform
from riskframe.sources.tables import write_table


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so widening an id's type does not change its shard."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite"
        )
    shards = [
        {"shard": shard, "weight": float(weight)} for shard, weight in weights.items()
    ]

    def score_shard(candidate: Column) -> Column:
        score = candidate["weight"] / -log(
            uniform(key.cast("string"), candidate["shard"])
        )
        return struct(score.alias("amount"), candidate["shard"].alias("shard"))

    return array_max(
        transform(
            literal(shards, "array<struct<shard:int,weight:double>>"), score_shard
        )
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its consecutive zero-based row number within the shard.

    Slots are ordered by a hash of the key and ``text`` (if present), so each shard is shuffled reproducibly on
    any cluster. Every row gets a unique slot. Rows with the same key, including null, go to the same shard, and
    duplicate rows are adjacent. The exception is a group of more than a thousand duplicates, which is spread
    across its shard; the order of that shard then also depends on the input partitioning. Existing ``shard``
    and ``slot`` columns are replaced, all others pass through, and empty input gives empty output.
    """
    key_col = col(quoted(key))
    text_cols = ["text"] if "text" in records.columns else []
    sharded = records.select(
        struct("*").alias("record"),
        shard_for_key(key_col, weights).alias("shard"),
        xxhash64(key_col.cast("string"), *text_cols).alias("draw"),
    )
    numbered = with_group_row_number(sharded, "shard", ["draw"], "slot", weights)
    return numbered.withColumn(
        "record", col("record").dropFields("shard", "slot")
    ).select("record.*", "shard", "slot")


def write_shards(
    records: DataFrame, folder: str, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Write the ``shards`` table, partitioned by shard and sorted by slot, and read it back.

    Fails without modifying the folder if the table already exists.
    """
    sharded = assign_shards(records, weights, key).sortWithinPartitions("shard", "slot")
    return write_table(sharded, folder, "shards", partition_by=["shard"], replace=False)
