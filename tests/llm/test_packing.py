"""Tests that sequence packing finds the best fill for a context window and places every token exactly once."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from riskframe.llm.bin_slack import find_best_fill, plan_packing_patterns
from riskframe.llm.jobs import pack_documents
from riskframe.llm.packing import assemble_sequences, pack_pieces
from riskframe.llm.tokenizing import default_tokenizer_file
from tests.llm.corpus import (
    unpack_token_ids,
    edge_case_rows,
    reference_token_ids,
    prose,
    table,
)


def filled(counts: dict[int, int]) -> int:
    return sum(length * count for length, count in counts.items())


def sequence_sizes(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting contiguous ids and offsets and no size above ``capacity``."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert list(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


def test_find_best_fill_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        available, capacity = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 40), 4)
        }, rng.randint(0, 90)
        subset_sums = (
            filled(dict(zip(available, counts)))
            for counts in product(*(range(count + 1) for count in available.values()))
        )
        best_fill = find_best_fill(capacity, available)
        assert best_fill <= Counter(available) and filled(best_fill) == max(
            total for total in subset_sums if total <= capacity
        )


def test_packing_plan_beats_first_fit_and_stays_small_for_large_counts():
    # First-fit decreasing would pair 5 with 4 and need a third bin.
    assert list(plan_packing_patterns(10, {5: 1, 4: 1, 3: 3, 2: 1})) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]
    rng = random.Random(0)
    counts = {length: rng.randrange(10**11) for length in range(1, 1025)}
    plan = list(plan_packing_patterns(1024, counts))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert filled(pattern) <= 1024
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 3000
    with pytest.raises(ValueError, match="between 1 and 10"):
        list(plan_packing_patterns(10, {11: 1}))


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = (
        edge_case_rows() + [(i, prose(i, i)) for i in range(40)] + [(77, "same")] * 30
    )
    packed = pack_pieces(table(spark, rows), default_tokenizer_file(), capacity=100)
    pieces = packed.collect()
    sizes = sequence_sizes(pieces, 100)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 100, pad_id=7).collect()
    }
    assert all(
        unpack_token_ids(row.ids)[sizes[seq_id] :] == [7] * (100 - sum(row.lengths))
        for seq_id, row in sequences.items()
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)

    def unpack_piece(piece) -> tuple:
        ids = unpack_token_ids(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
        return piece.doc_id, piece.start, piece.doc_tokens, *ids

    encoded = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    expected = (
        (doc_id, start, len(ids), *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )
    assert Counter(map(unpack_piece, pieces)) == Counter(expected)


def test_preserves_token_count_with_many_duplicate_rows(spark):
    rows = [(i, prose(i, i)) for i in range(40)] + [(77, "same")] * 3000
    pieces = pack_pieces(
        table(spark, rows), default_tokenizer_file(), capacity=100
    ).collect()
    assert sum(sequence_sizes(pieces, 100)) == sum(
        len(reference_token_ids(text)) for _, text in rows
    )


def test_pack_documents_writes_sequences_with_little_padding(
    spark, sample_dir, tmp_path
):
    sizes = sequence_sizes(
        pack_documents(spark, sample_dir, str(tmp_path)).collect(), 1024
    )
    assert sum(sizes) / (1024 * len(sizes)) > 0.99
    assert spark.read.parquet(str(tmp_path / "sequences.parquet")).count() == len(sizes)


def test_handles_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(table(spark, []), default_tokenizer_file())
    ).isEmpty()
