"""Helpers for running Python functions over Arrow record batches on executors."""

from __future__ import annotations

import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_shipped_contexts_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source to Spark's Python workers so that it need not be installed on them."""
    sc = spark.sparkContext
    with _shipped_contexts_lock:
        # If the package was imported from an archive, that archive has already been submitted.
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            f"{_PACKAGE_DIR.name}-source",
            f"{_PACKAGE_DIR.name}.zip",
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(str(archive_path))
        _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``. It yields zero or more batches, each as a dict of columns."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def split_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with a total size of at most ``limit`` plus one row, to bound memory usage."""
    sizes = row_sizes.to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the bytes of ``data[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
