"""Tests that token IDs match the reference tokenizer, round-trip at any bit width and support random access."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.bit_packing import pack_bits, unpack_bits
from riskframe.llm.jobs import tokenize_documents
from riskframe.llm.token_files import (
    read_token_documents,
    read_token_range,
    write_token_files,
)
from riskframe.llm.tokenizing import Encoder, default_tokenizer_file, get_worker_encoder
from tests.llm.corpus import (
    read_input_rows,
    unpack_token_ids,
    edge_case_rows,
    reference_token_ids,
    prose,
    table,
)
from tests.support import assert_rows_equal

# Fragments that can occur at a split boundary, including whitespace variants, contractions and a special token.
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u3000.,|<'1é好😀",
    "  ",
    "a",
    "The",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(texts):
    token_ids, offsets = get_worker_encoder(default_tokenizer_file(), 0).encode(
        pa.array(texts)
    )
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_token_ids, texts))


def test_other_tokenizer_type_falls_back_to_whole_text_encoding():
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert Encoder(tokenizer_file).encode(pa.array(["Two  Words", ""]))[0].tolist() == [
        *reference_token_ids("Two  Words", tokenizer_file),
        0,
    ]


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packing_is_dense_and_supports_random_access(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 100), 2**bits - 1
    )
    packed = pack_bits(values, bits)
    expected_int = sum(int(value) << bits * i for i, value in enumerate(values))
    assert packed == expected_int.to_bytes(-(-101 * bits // 8), "little")
    for start, count in ((0, 101), (7, 30), (100, 1), (8, 0)):
        assert (
            unpack_bits(packed, bits, start, count).tolist()
            == values[start : start + count].tolist()
        )
    with pytest.raises(ValueError, match="do not fit"):
        pack_bits(np.array([2**bits]), bits)


def test_edge_case_rows_round_trip_at_17_bits(spark, tmp_path):
    rows = edge_case_rows() + [(doc_id, prose(doc_id, doc_id)) for doc_id in range(50)]
    eos_id = 70_000
    folder = str(tmp_path)
    write_token_files(
        table(spark, rows), folder, default_tokenizer_file(), eos_id, block_ids=200
    )
    blocks = spark.read.parquet(f"{folder}/token_blocks.parquet").collect()
    assert all(
        block.bits == 17 and len(block.packed) == -(-17 * block.n_ids // 8)
        for block in blocks
    )

    actual = sorted(
        read_token_documents(spark, folder).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    expected = [
        (doc_id, [*reference_token_ids(text)[:-1], eos_id]) for doc_id, text in rows
    ]
    assert sorted(
        ((row.doc_id, unpack_token_ids(row.ids)) for row in actual), key=repr
    ) == sorted(expected, key=repr)

    token_stream = unpack_token_ids(b"".join(row.ids for row in actual))
    for start, count in (
        (0, 5),
        (333, 1500),
        (len(token_stream) - 3, 10),
        (len(token_stream), 4),
    ):
        assert (
            read_token_range(spark, folder, start, count).tolist()
            == token_stream[start : start + count]
        )


def test_job_matches_reference_tokenizer(spark, tiny_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_input_rows(tiny_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows_equal(tokenize_documents(spark, tiny_dir), expected)


def test_handles_empty_input(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), default_tokenizer_file())
    assert read_token_documents(spark, str(tmp_path)).isEmpty()
    assert len(read_token_range(spark, str(tmp_path), 0, 5)) == 0
