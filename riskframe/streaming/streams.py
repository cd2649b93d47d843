"""Helpers for reading tables as file streams, deduplicating them, and running checkpointed streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from riskframe.execution import session_defaults
from riskframe.sources.folders import join_path, exists
from riskframe.sources.tables import table_path

SCHEMAS = {
    "score_requests": "request_id bigint, received_at timestamp_ntz, request_body string",
    "served_scores": (
        "score_id bigint, batch_id bigint, transaction_id bigint, scored_at timestamp_ntz, "
        "logged_at timestamp_ntz, transaction_amt double, product_cd string, probability double"
    ),
}

# Number of salt buckets. Caps the rows per id that reach the final deduplication, regardless of redeliveries.
_DEDUP_BUCKETS = 1_024

# Deduplication state never expires, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default, a job processes all available data and returns; the next run resumes from there. With
    ``poll_seconds`` set, it keeps running and polls for new files at that interval.
    """

    files_per_batch: int = 10_000
    poll_seconds: int | None = None


def read_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a table's Parquet files as a stream. Files are picked up regardless of their modification time."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(
            f"Input {name} is missing: {data_dir} has no {name}.parquet"
        )
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{{{name}}}.parquet")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a file stream by ``key``, keeping the first row per key no matter how late rows arrive.

    A first pass deduplicates by key and a salt derived from the file path and row index, which spreads a hot key
    across all tasks. There is no watermark, since it would drop late rows and evict old ids. The state holds
    two entries per id, plus one for each additional salt bucket that its duplicates fall into.
    """
    salt = pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"), _DEDUP_BUCKETS
    ).cast("smallint")
    return (
        stream.withColumn("lane", salt)
        .dropDuplicates([key, "lane"])
        .drop("lane")
        .dropDuplicates([key])
    )


def checkpoint_folder(folder: str, job_name: str) -> str:
    """Return a job's checkpoint location, next to its output tables since neither is valid without the other."""
    return join_path(folder, "checkpoints", job_name)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> None:
    """Start or resume a streaming query from its checkpoint and block until it terminates."""
    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    # A streaming query copies the session config when it starts.
    with session_defaults(spark, _ROCKSDB_STATE_CONF):
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
