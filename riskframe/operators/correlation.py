"""Pearson correlation for every pair of columns, using pairwise-complete observations.

Each task computes the moments of all pairs with four matrix products per batch. Only these moments are shuffled, and
they are merged per column, which avoids both exploding rows by pair and collecting all partial results in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from riskframe.functions.columns import literal
from riskframe.workers import ship_package

_ROWS_PER_CHUNK = 4096
_MERGE_GROUPS = 512
# If centring reduces a sum of squares below this fraction of its value, catastrophic cancellation makes it unreliable.
_CANCELLATION_THRESHOLD = 1e-4
_EPSILON = 1e-9
_PARTIALS_SCHEMA = "first int, merge_group int, moments binary"


class _Moments(NamedTuple):
    """Statistics per column pair: the row count, the sum of centred products, and each column's mean (an observed
    anchor value plus an offset) and sum of centred squares. The latter is exactly 0 for a constant column.
    """

    rows: np.ndarray
    products: np.ndarray
    anchors: np.ndarray
    offsets: np.ndarray
    squares: np.ndarray

    @classmethod
    def unpacked(cls, data: bytes) -> _Moments:
        matrix = np.frombuffer(data).reshape(8, -1)
        return cls(matrix[0], matrix[1], matrix[2:4], matrix[4:6], matrix[6:8])

    def merged(self, other: _Moments) -> _Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        counts = self.rows + other.rows
        anchors = np.where(self.rows > 0, self.anchors, other.anchors)
        deltas = (other.anchors - anchors) + (other.offsets - self.offsets)
        weight = other.rows / np.maximum(counts, 1)
        products = (
            self.products + other.products + self.rows * weight * deltas[0] * deltas[1]
        )
        squares = self.squares + other.squares + self.rows * weight * deltas**2
        return _Moments(
            counts, products, anchors, self.offsets + weight * deltas, squares
        )


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute the moments of all column pairs. ``values`` has shape (columns, rows), with NaN for missing values."""
    is_valid = ~np.isnan(values)
    pairs = np.array(np.triu_indices(len(values), 1))
    medians = np.nan_to_num(
        np.sort(values)[np.arange(len(values)), is_valid.sum(axis=1) // 2]
    )
    shifted = np.where(is_valid, values - medians[:, None], 0)
    weights = is_valid.astype(float)
    counts = (weights @ weights.T)[*pairs]
    sums, raw_squares = (
        (power @ weights.T)[pairs, pairs[::-1]] for power in (shifted, shifted**2)
    )
    offsets = sums / np.maximum(counts, 1)
    products = (shifted @ shifted.T)[*pairs] - sums[0] * offsets[1]
    moments = _Moments(
        counts, products, medians[pairs], offsets, raw_squares - sums * offsets
    )

    # On a pair's complete rows, a column may be constant or far from its median. Recompute to avoid cancellation.
    for pair in np.flatnonzero(
        (moments.squares < _CANCELLATION_THRESHOLD * raw_squares).any(axis=0)
    ):
        pair_values = values[pairs[:, pair]][:, is_valid[pairs[:, pair]].all(axis=0)]
        pair_shifted = pair_values - pair_values[:, :1]
        centred = pair_shifted - pair_shifted.mean(axis=1, keepdims=True)
        moments.anchors[:, pair], moments.offsets[:, pair] = pair_values[
            :, 0
        ], pair_shifted.mean(axis=1)
        moments.products[pair], moments.squares[:, pair] = centred[0] @ centred[1], (
            centred**2
        ).sum(axis=1)
    return moments


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row per column, holding the moments of its pairs with all later columns."""
    total, num_columns = None, 0
    for batch in filter(len, batches):
        values = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        for start in range(0, len(values), _ROWS_PER_CHUNK):
            chunk_moments = _compute_moments(
                values[start : start + _ROWS_PER_CHUNK].T.copy()
            )
            num_columns = values.shape[1]
            total = chunk_moments if total is None else total.merged(chunk_moments)
    if num_columns > 1:
        moments_by_column = np.hsplit(
            np.vstack(total), np.arange(num_columns - 1, 1, -1).cumsum()
        )
        merge_group = TaskContext.get().partitionId() % _MERGE_GROUPS
        key_columns = pa.array(range(num_columns - 1), pa.int32()), pa.array(
            [merge_group] * (num_columns - 1), pa.int32()
        )
        yield pa.record_batch(
            [*key_columns, [moments.tobytes() for moments in moments_by_column]],
            ["first", "merge_group", "moments"],
        )


def _merge_moments(partials: pa.Table) -> _Moments:
    return reduce(
        _Moments.merged,
        (_Moments.unpacked(scalar.as_py()) for scalar in partials["moments"]),
    )


def _merge_partials(partials: pa.Table) -> pa.Table:
    return partials.slice(0, 1).set_column(
        2, "moments", [[np.vstack(_merge_moments(partials)).tobytes()]]
    )


def _compute_correlations(partials: pa.Table) -> pa.Table:
    moments = _merge_moments(partials)
    first_index = partials["first"][0].as_py()
    with np.errstate(all="ignore"):
        correlations = moments.products / np.sqrt(moments.squares).prod(axis=0)
    clipped = np.where(abs(correlations) < _EPSILON, 0, correlations.clip(-1, 1))
    return pa.table(
        {
            "first": np.full(len(clipped), first_index, np.int32),
            "second": np.arange(
                first_index + 1, first_index + 1 + len(clipped), dtype=np.int32
            ),
            "shared_rows": moments.rows.astype(np.int64),
            "correlation": pa.array(clipped, mask=~np.isfinite(correlations)),
        }
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``shared_rows`` and ``correlation`` for each ``column_a`` and every later ``column_b``.

    ``df`` holds the column values in the ``numbers`` array, with NaN for missing values. The correlation is null
    if either column has fewer than two distinct values in the rows where both are present.
    """
    spark = df.sparkSession
    names = literal(list(columns), "array<string>")
    ship_package(spark)
    correlations = (
        df.select("numbers")
        .mapInArrow(_compute_partition_moments, _PARTIALS_SCHEMA)
        .groupBy("first", "merge_group")
        .applyInArrow(_merge_partials, _PARTIALS_SCHEMA)
        .groupBy("first")
        .applyInArrow(
            _compute_correlations,
            "first int, second int, shared_rows bigint, correlation double",
        )
    )
    second_index_sql = f"explode(sequence(int(id) + 1, {len(columns) - 1})) as second"
    pairs = spark.range(len(columns) - 1).selectExpr(
        "int(id) as first", second_index_sql
    )
    return pairs.join(correlations, ["first", "second"], "left").select(
        names[col("first")].alias("column_a"),
        names[col("second")].alias("column_b"),
        zeroifnull("shared_rows").alias("shared_rows"),
        "correlation",
    )
