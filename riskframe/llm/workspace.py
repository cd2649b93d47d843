"""Materialize intermediate tables for multi-step operators.

Tables are written as Parquet to the shared folder, so losing an executor only requires recomputing its part
of the current step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.execution import session_defaults
from riskframe.sources.folders import join_path, temporary_folder, create_scratch_folder

Store = Callable[[DataFrame], DataFrame]

# Rows can be large. A read batch never spans row groups, so small row groups limit reader memory.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 * 1024**2)}

# A step's shuffle files are no longer needed once its output is materialized.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Without a ``folder``, the files last until the application exits."""
    spark = df.sparkSession
    path = join_path(folder or create_scratch_folder(spark), uuid.uuid4().hex)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONFIG):
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield :func:`materialize` bound to a temporary folder that is deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield partial(materialize, folder=folder)
