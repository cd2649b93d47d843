"""Bin packing of documents into fixed-length training sequences, with little padding and no unnecessary splits.

A document is split only if it is longer than a sequence. Packing patterns are planned from a histogram of piece
lengths, and each piece is matched to the plan by its row number among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
)

from riskframe.llm.bin_slack import plan_packing_patterns
from riskframe.llm.documents import select_keyed_texts, get_column_type
from riskframe.llm.groups import with_group_row_number
from riskframe.llm.tokenizing import (
    END_ID,
    ID_TYPE,
    encode_in_chunks,
    get_worker_encoder,
)
from riskframe.llm.workspace import materialize
from riskframe.operators.frames import create_small_dataframe
from riskframe.workers import to_binary_array, map_batches

SEQUENCE_CAPACITY = 1024

_PLACEMENT_SCHEMA = "length bigint, first_no bigint, pieces bigint, per_sequence int, first_sequence bigint, first_offset int"


def _tokenize_and_split(
    tokenizer_file: str, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    for chunk, token_ids, doc_offsets in encode_in_chunks(
        get_worker_encoder(tokenizer_file, end_id), batch
    ):
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = (
            np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
        ) * capacity
        piece_offsets = np.append(doc_offsets[doc_idx] + starts, len(token_ids))
        yield {
            "doc": chunk["doc"].take(doc_idx),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_binary_array(token_ids, piece_offsets),
        }


def _plan_placements(
    capacity: int, length_counts: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield one row per packing pattern and piece length, mapping a range of pieces to sequences and offsets."""
    placed_counts = dict.fromkeys(length_counts, 0)
    first_sequence = 0
    for pattern, n_sequences in plan_packing_patterns(capacity, length_counts):
        offset = 0
        for length, count in pattern.items():
            yield length, placed_counts[
                length
            ], count * n_sequences, count, first_sequence, offset
            placed_counts[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences


def pack_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, and assign each token to exactly one sequence of at most ``capacity``.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``, ``length``, binary
    ``ids``, their ``ids_crc32`` checksum, and its ``sequence_id`` and ``offset``, both zero-based and without gaps.
    Only one count per length is collected, and the size of the broadcast plan is bounded by ``capacity``.

    A null or empty text gives a piece containing only ``end_id``. Every row is packed, including duplicates and
    rows with null ids. Pieces of equal length are assigned in hash order, with large groups of duplicates spread
    among them. No other column is read, and an empty table returns no rows. ``tokenizer_file`` must be readable
    on every executor.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    schema = f"doc {get_column_type(texts, 'doc')}, start bigint, length bigint, doc_tokens bigint, ids binary"
    tokenized = map_batches(
        texts, partial(_tokenize_and_split, tokenizer_file, end_id, capacity), schema
    )
    pieces = materialize(tokenized.withColumn("ids_crc32", crc32("ids")))
    length_counts = dict(pieces.groupBy("length").count().collect())
    placements = create_small_dataframe(
        spark, _plan_placements(capacity, length_counts), _PLACEMENT_SCHEMA
    )
    return (
        with_group_row_number(
            pieces, "length", ["doc", "start"], "piece_no", length_counts
        )
        .join(broadcast(placements), "length")
        .filter("piece_no >= first_no and piece_no < first_no + pieces")
        .selectExpr(
            "doc.doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "first_sequence + (piece_no - first_no) div per_sequence as sequence_id",
            "first_offset + (piece_no - first_no) % per_sequence * length as offset",
            "ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    The binary ``ids`` are padded to ``capacity``. ``doc_ids`` and ``lengths`` describe the pieces in order,
    so that a trainer can build attention and loss masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            padded_ids.alias("ids"),
        )
    )
