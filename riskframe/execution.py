"""Spark execution helpers for concurrent jobs, repartitioning, caching and checkpointing.

All data persisted here survives executor loss: it is either recomputed or stored in the shared folder.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from riskframe.sources.folders import (
    join_path,
    create_scratch_folder,
    shared_folder,
    size_in_bytes,
)

MAX_CONCURRENT_JOBS = 8

# Defaults for actions over hundreds of columns. Batches of 4,096 such rows overflow the CPU
# caches, and the JVM does not JIT-compile generated methods larger than 8,000 bytes.
WIDE_ROW_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Inputs up to this size may have too few row groups to use all cores; larger ones are not repartitioned.
_MAX_REPARTITION_BYTES = 256 * 1024**2
_REPARTITION_BYTES_PER_TASK = 96 * 1024
_MIN_SPLIT_BYTES = 4 * 1024**2
_SMALL_TASK_COUNT = 3

# Each task deserializes its own copy of the model, which costs as much as scoring a few thousand records.
_MIN_RECORDS_PER_TASK = 2_000
_MAX_RECORDS_PER_TASK = 200_000

# Number of active session_defaults contexts using each (session, config key), across all threads.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = threading.Lock()


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent steps concurrently in the caller's job group to make use of idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        return list(
            pool.map(
                lambda step: step(),
                [inheritable_thread_target(spark)(step) for step in steps],
            )
        )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session.

    Contexts may overlap across threads: a default stays set until the last context using it exits.
    """
    with _default_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _default_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _default_ref_counts_lock:
            for key in managed_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds compute-heavy work and so must not be coalesced."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def input_bytes(df: DataFrame) -> float:
    """Return the total size of the input files, or infinity if there are none or more than a few."""
    files = _input_files(df)
    return (
        sum(size_in_bytes(df.sparkSession, file) for file in files)
        if 0 < len(files) <= _SMALL_TASK_COUNT
        else math.inf
    )


def _input_files(df: DataFrame) -> list[str]:
    return [unquote(uri) for uri in df.inputFiles()]


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across cores if the input has only a few small Parquet row groups. Otherwise skip the shuffle."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    if not 2 * _REPARTITION_BYTES_PER_TASK <= size_bytes <= _MAX_REPARTITION_BYTES:
        return df
    if size_bytes > _SMALL_TASK_COUNT * _MIN_SPLIT_BYTES:
        nonempty_partitions = (
            spark.read.parquet(*_input_files(df))
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        if nonempty_partitions > _SMALL_TASK_COUNT:
            return df
    return df.repartition(
        min(
            spark.sparkContext.defaultParallelism,
            size_bytes // _REPARTITION_BYTES_PER_TASK,
        )
    )


def repartition_by_record_count(df: DataFrame, record_count: int) -> DataFrame:
    """Repartition to balance ``record_count`` compute-heavy records across cores, in full waves of tasks.

    Spark splits files by size and never splits a row group, which can leave half the cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = record_count // (cores * _MAX_RECORDS_PER_TASK) + 1
    return df.repartition(min(cores * waves, record_count // _MIN_RECORDS_PER_TASK + 1))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def temporary_local_checkpoint(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame to executor disks, then unpersist it and delete its shuffle files on exit.

    A regular checkpoint and its upstream shuffle files remain until driver GC, so they accumulate in a loop.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        rdd = df.rdd
        yield df
    finally:
        df.unpersist(blocking=True)
    rdd.cleanShuffleDependencies(blocking=True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder, truncating lineage and preserving partitioning and order."""
    shared_folder(df.sparkSession)
    with session_defaults(df.sparkSession, WIDE_ROW_CONFIG):
        return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but write Parquet to allow column pruning and accurate join size estimates."""
    path = join_path(create_scratch_folder(df.sparkSession), "staged")
    with session_defaults(df.sparkSession, WIDE_ROW_CONFIG):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
