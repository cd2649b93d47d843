"""Store a corpus as a single stream of token ids, bit-packed at the minimum width for the vocabulary.

The output folder holds two Parquet tables, so Spark can write and safely commit them on any file system:

- ``token_blocks``: whole documents, bit-packed into ``packed`` at ``bits`` per id. A block has ``n_ids`` ids and
  starts ``offset`` ids into its ``part``; ``doc_offsets`` holds the start of each of its ``doc_ids`` in the block.
- ``token_parts``: the ``start`` of each part in the stream and its ``n_ids``, one row per write task.

Offsets are relative to a part so that no task has to wait for the others' totals, and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from riskframe.execution import get_shuffle_partition_count
from riskframe.llm.bit_packing import pack_bits, unpack_bits
from riskframe.llm.documents import select_keyed_texts, get_column_type
from riskframe.llm.tokenizing import (
    END_ID,
    ID_TYPE,
    encode_in_chunks,
    get_worker_encoder,
)
from riskframe.llm.workspace import PARQUET_OPTIONS
from riskframe.sources.tables import read_table, table_path, write_table
from riskframe.workers import to_binary_array, map_batches, split_batch

_BLOCKS, _PARTS = "token_blocks", "token_parts"
_IDS_PER_CHUNK = 2**20


@dataclass
class _BlockPacker:
    """Packs one task's sorted batches into blocks, keeping a running count of packed ids."""

    tokenizer_file: str
    end_id: int
    block_ids: int
    packed_ids: int = 0

    def __call__(self, batch: pa.RecordBatch) -> Iterator[dict]:
        encoder = get_worker_encoder(self.tokenizer_file, self.end_id)
        for chunk, ids, doc_bounds in encode_in_chunks(encoder, batch):
            first_rows = np.append(
                np.unique(doc_bounds[:-1] // self.block_ids, return_index=True)[1],
                len(chunk),
            )
            block_bounds = doc_bounds[first_rows]
            yield {
                "part": [TaskContext.get().partitionId()] * (len(block_bounds) - 1),
                "offset": self.packed_ids + block_bounds[:-1],
                "n_ids": np.diff(block_bounds),
                "doc_ids": pa.ListArray.from_arrays(first_rows, chunk["doc_id"]),
                "doc_offsets": pa.ListArray.from_arrays(
                    first_rows,
                    doc_bounds[:-1] - block_bounds[:-1].repeat(np.diff(first_rows)),
                ),
                "bits": [encoder.id_bits] * (len(block_bounds) - 1),
                "packed": [
                    pack_bits(ids[start:end], encoder.id_bits)
                    for start, end in pairwise(block_bounds)
                ],
            }
            self.packed_ids += len(ids)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    block_ids: int = 8192,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in document id order.

    ``tokenizer_file`` must be readable on every executor. Blocks hold roughly ``block_ids`` ids; a longer
    document produces a longer block. A null or empty text is encoded as just the end id. All rows are written,
    including duplicates, and null ids sort first. Other columns are ignored, and empty input gives empty files.
    Fails without modifying the folder if it already contains token files.
    """
    spark = documents.sparkSession
    # Use the source partition id as a tiebreaker so range partitioning can split duplicate rows.
    rows = select_keyed_texts(documents).select(
        "doc.*", "text", spark_partition_id().alias("origin")
    )
    sort_cols = ["doc_id", "variant", "origin"]
    ordered = rows.repartitionByRange(
        get_shuffle_partition_count(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    blocks = map_batches(
        ordered.select("doc_id", "text"),
        _BlockPacker(tokenizer_file, end_id, block_ids),
        f"part int, offset bigint, n_ids bigint, doc_ids array<{get_column_type(rows, 'doc_id')}>,"
        " doc_offsets array<bigint>, bits int, packed binary",
    )
    blocks.write.options(**PARQUET_OPTIONS).parquet(table_path(folder, _BLOCKS))
    part_sizes = (
        read_table(spark, folder, _BLOCKS)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    write_table(part_sizes.withColumn("start", start), folder, _PARTS, replace=False)


def _unpack_documents(batch: pa.RecordBatch) -> Iterator[dict]:
    for blocks in split_batch(batch, batch["n_ids"], _IDS_PER_CHUNK):
        sizes = blocks["n_ids"].to_numpy()
        block_indices = blocks["doc_offsets"].value_parent_indices().to_numpy()
        packed_blocks = zip(
            blocks["packed"].to_pylist(), blocks["bits"].to_pylist(), sizes.tolist()
        )
        ids = np.concatenate(
            [
                unpack_bits(packed, bits, 0, count)
                for packed, bits, count in packed_blocks
            ]
        )
        offsets = blocks["doc_offsets"].flatten().to_numpy()
        doc_bounds = np.append(
            (sizes.cumsum() - sizes)[block_indices] + offsets, len(ids)
        )
        yield {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": blocks["start"].to_numpy()[block_indices] + offsets,
            "n_tokens": np.diff(doc_bounds),
            "ids": to_binary_array(ids, doc_bounds),
        }


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` in the stream, ``n_tokens`` and its binary ``ids``."""
    parts = read_table(spark, folder, _PARTS).select("part", "start")
    blocks = read_table(spark, folder, _BLOCKS).join(broadcast(parts), "part")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return map_batches(
        blocks.withColumn("start", col("start") + col("offset")),
        _unpack_documents,
        f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, count: int
) -> np.ndarray:
    """Read up to ``count`` token ids from the stream, beginning at offset ``start``.

    Offset predicates are pushed down to the files, so only row groups containing a requested block are read.
    """
    id_chunks = [np.empty(0, ID_TYPE)]
    parts = read_table(spark, folder, _PARTS).filter(
        f"start < {start + count} and start + n_ids > {start}"
    )
    for part in sorted(parts.collect(), key=lambda row: row.start):
        low = max(start - part.start, 0)
        high = start + count - part.start
        blocks = read_table(spark, folder, _BLOCKS).filter(col("part") == part.part)
        first_offset = (
            blocks.filter(col("offset") <= low).agg(F.max("offset")).first()[0]
        )
        overlapping_blocks = blocks.filter(
            col("offset").between(first_offset, high - 1)
        )
        for block in sorted(overlapping_blocks.collect(), key=lambda row: row.offset):
            skip = max(low - block.offset, 0)
            id_chunks.append(
                unpack_bits(
                    bytes(block.packed),
                    block.bits,
                    skip,
                    min(high - block.offset, block.n_ids) - skip,
                )
            )
    return np.concatenate(id_chunks)
