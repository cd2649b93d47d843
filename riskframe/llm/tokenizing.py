"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each distinct word.

Byte-level BPE never merges across certain boundaries, such as the space before a word. Texts are split into
pieces at those boundaries, and only pieces missing from the worker's cache are passed to the library. The ids
are identical to those from encoding each text whole, which is the fallback for all other tokenizer types.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from riskframe.workers import to_binary_array, split_batch

END_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Binary columns named ``ids`` hold token ids of this dtype; read them with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

# This byte never occurs in valid UTF-8, so it is safe as an end-of-text marker.
_END_MARKER = b"\xff"
_CHUNK_BYTES = 2 * 1024**2
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 40
_PIECES_PER_SEQUENCE = 32
_PIECES_PER_CALL = 4096


def default_tokenizer_file() -> str:
    """Return the default tokenizer's path in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class Encoder:
    """A tokenizer with a bounded cache of token ids for previously seen pieces."""

    def __init__(self, tokenizer_file: str, end_id: int = END_ID) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._remembered = {_END_MARKER: np.array([end_id], ID_TYPE).tobytes()}

        vocabulary = self._tokenizer.get_vocab()
        self.id_bits = max(1, max(end_id, *vocabulary.values()).bit_length())
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        # Masks for bytes that cannot start whitespace or a special token, and for bytes that end a run of letters.
        special_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        non_space_bytes = bytes(
            [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        )
        self._solid = _byte_mask(non_space_bytes) & ~_byte_mask(
            bytes(token[0] for token in special_tokens)
        )
        self._letter = _byte_mask(string.ascii_letters.encode())
        self._after_letters = (
            _byte_mask(bytes(range(0x80)))
            & ~self._letter
            & ~_byte_mask(b"".join(special_tokens))
        )
        self._by_pieces = self._is_plain_byte_level() and vocabulary.keys() >= set(
            pre_tokenizers.ByteLevel.alphabet()
        )

    def _is_plain_byte_level(self) -> bool:
        model = self._tokenizer.model
        pre_tokenizer = self._tokenizer.pre_tokenizer
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                token.content.isascii() and " " not in token.content
                for token in special_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in special_tokens
            )
        )

    def _cut(self, data: np.ndarray) -> np.ndarray:
        """Return piece start offsets: at a space before a word, after a run of letters, and around each end marker."""
        is_start = data == _END_MARKER[0]
        is_start[1:] |= (data[:-1] == _END_MARKER[0]) | (
            self._letter.take(data[:-1]) & self._after_letters.take(data[1:])
        )
        is_start[:-1] |= (data[:-1] == ord(" ")) & self._solid.take(data[1:])
        is_start[0] = True
        return np.flatnonzero(is_start)

    def _encode_new(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Yield the ids of each piece. Pieces are encoded in long sequences, then separated by token byte lengths."""
        for offset in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[offset : offset + _PIECES_PER_CALL]
            words = [piece.decode() for piece in batch]
            sequences = [
                words[i : i + _PIECES_PER_SEQUENCE]
                for i in range(0, len(words), _PIECES_PER_SEQUENCE)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                sequences, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
            )
            ends = np.searchsorted(
                self._token_bytes[ids].cumsum(),
                np.cumsum(list(map(len, batch))),
                side="right",
            )
            data = ids.tobytes()
            yield from (
                data[start:end]
                for start, end in pairwise([0, *(ends * ID_TYPE.itemsize).tolist()])
            )

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(
            _END_MARKER.join([*texts.cast(pa.large_binary()).to_pylist(), b""]),
            np.uint8,
        )
        starts = self._cut(data)
        pieces = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._remembered.get, distinct))
        cache_misses = [
            piece for piece, ids in zip(distinct, cached_ids) if ids is None
        ]
        new_ids = dict(zip(cache_misses, self._encode_new(cache_misses)))
        cacheable = (
            entry
            for entry in new_ids.items()
            if len(entry[0]) <= _MAX_CACHED_PIECE_BYTES
        )
        self._remembered.update(
            islice(cacheable, _MAX_CACHED_PIECES - len(self._remembered))
        )

        id_lookup = pa.array(
            [ids or new_ids[piece] for piece, ids in zip(distinct, cached_ids)],
            pa.large_binary(),
        )
        _, offsets, ids = id_lookup.take(pieces.indices).buffers()
        ends = (
            np.frombuffer(offsets, np.int64)[
                np.flatnonzero(data[starts] == _END_MARKER[0]) + 1
            ]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, ends[-1]), np.append(0, ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, appending the end id to each. Returns the concatenated ids and text boundaries."""
        if self._by_pieces:
            return self._encode_by_pieces(texts)
        encoded = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        ids = [np.array([*text_ids, self._end_id], ID_TYPE) for text_ids in encoded]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])


@lru_cache(maxsize=1)
def get_worker_encoder(tokenizer_file: str, end_id: int) -> Encoder:
    """Return this process's cached encoder. Parallelism is off by default because Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_file, end_id)


def encode_in_chunks(
    encoder: Encoder, batch: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode a batch's ``text`` column in chunks of a few megabytes, yielding ``(chunk, ids, bounds)``."""
    for chunk in split_batch(batch, pc.binary_length(batch["text"]), _CHUNK_BYTES):
        yield chunk, *encoder.encode(chunk["text"])
