"""Corpus-wide passage deduplication using sliding windows of sentences.

A span starts at every sentence. Spans are grouped across the corpus by their 128-bit hash, and the
sentences covered by every occurrence except the first are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    rank,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskframe.llm.documents import (
    annotate_documents,
    select_keyed_texts,
    get_column_type,
)
from riskframe.llm.workspace import materialize
from riskframe.workers import map_batches

# Matches a newline, a full-width terminator, or a terminator followed by optional closing quotes and whitespace.
_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’)\]]*\s)\s*""")
_CLAUSE_END = re.compile(r"[,;:]\s+")
_WORD = re.compile(r"\S+")
_SPANS_PER_BATCH = 100_000


@dataclass(frozen=True)
class SpanRule:
    """Settings for splitting text into sentences and grouping them into spans.

    A span covers ``sentences`` sentences and is extended until it has ``min_words`` words, because a few short
    sentences can repeat by chance. It ends early once it has ``enough_words`` words. A sentence longer than
    ``long_sentence`` words is split into clauses, so passages pasted mid-sentence are also detected.

    A clause that is still too long, as in an unpunctuated transcript, is split by content-defined chunking:
    before the word with the minimum hash in each window of ``phrase_words`` words. Duplicates therefore get the
    same boundaries regardless of context, and in such text every repeat of at least
    ``enough_words + 2 * phrase_words`` words is detected.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24
    long_sentence: int = 20
    phrase_words: int = 13

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence and a word, and enough_words may not be below min_words"
            )
        if not 1 <= self.phrase_words <= self.long_sentence:
            raise ValueError(
                "A phrase needs a word, and phrase_words may not be above long_sentence"
            )

    def _phrases(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, int, list[str]]]:
        words = text[start:end].split()
        if len(words) <= self.long_sentence:
            yield start, end, words
            return
        hashes = np.fromiter(
            (xxh3_64_intdigest(word.encode()) for word in words), np.uint64
        )
        min_indices = sliding_window_view(hashes, self.phrase_words).argmin(axis=1)
        bounds = sorted(
            {0, *(min_indices + np.arange(len(min_indices))).tolist(), len(words)}
        )
        offsets = [
            start,
            *[word.start() for word in _WORD.finditer(text, start, end)][1:],
            end,
        ]
        yield from (
            (offsets[left], offsets[right], words[left:right])
            for left, right in pairwise(bounds)
        )

    def split(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """Yield ``(start, end, words)`` for each sentence. The range includes trailing whitespace."""
        for start, end in pairwise(
            [0, *(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]
        ):
            words = text[start:end].split()
            if len(words) > self.long_sentence:
                bounds = dict.fromkeys(
                    [
                        start,
                        *(
                            match.end()
                            for match in _CLAUSE_END.finditer(text, start, end)
                        ),
                        end,
                    ]
                )
                for left, right in pairwise(bounds):
                    yield from self._phrases(text, left, right)
            elif words:
                yield start, end, words

    def spans(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, end, hash)`` for each span. Whitespace is normalized before hashing."""
        segments = [
            (start, end, len(words), " ".join(words).encode())
            for start, end, words in self.split(text)
        ]
        if not segments:
            return
        starts, ends, word_counts, normalized = zip(*segments)
        word_offsets = [0, *accumulate(word_counts)]
        for first, start in enumerate(starts):
            min_stop = bisect_left(
                word_offsets, word_offsets[first] + self.min_words, first
            )
            max_stop = bisect_left(
                word_offsets, word_offsets[first] + self.enough_words, first
            )
            stop = max(min_stop, min(first + self.sentences, max_stop))
            if stop <= len(segments):
                yield start, ends[stop - 1], xxh3_128_digest(
                    b" ".join(normalized[first:stop])
                )


def _hash_spans(rule: SpanRule, batch: pa.RecordBatch) -> Iterator[dict]:
    """Hash the spans in a batch. In-batch duplicates are flagged as ``known`` and need no global comparison."""
    keys, texts = batch["doc"], batch["text"]
    seen, spans, previous_key = set(), [], None

    def build_columns() -> dict:
        rows, starts, ends, digests, duplicate_flags = zip(*spans)
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return {
            "doc": keys.take(list(rows)),
            "start": starts,
            "end": ends,
            "high": high,
            "low": low,
            "known": duplicate_flags,
        }

    for row in pc.array_sort_indices(keys, null_placement="at_start").to_pylist():
        if (key := keys[row].as_py()) == previous_key:
            continue
        previous_key = key
        for start, end, digest in rule.spans(texts[row].as_py()):
            spans.append((row, start, end, digest, digest in seen))
            seen.add(digest)
        if len(spans) >= _SPANS_PER_BATCH:
            yield build_columns()
            spans.clear()
    if spans:
        yield build_columns()


def find_repeated_passages(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return the merged ranges of spans with an earlier occurrence: ``doc``, ``start`` and ``end`` in code points."""
    texts = select_keyed_texts(documents)
    schema = f"doc {get_column_type(texts, 'doc')}, start int, end int, high bigint, low bigint, known boolean"
    spans = map_batches(texts, partial(_hash_spans, rule), schema)
    # Salt known duplicates to avoid skew on frequent spans; only one row per batch can be the first occurrence.
    hash_window = Window.partitionBy(
        "high", "low", when(col("known"), F.hash("doc"))
    ).orderBy("doc", "start")
    duplicates = spans.withColumn("place", rank().over(hash_window)).filter(
        "known or place > 1"
    )
    doc_window = Window.partitionBy("doc").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        duplicates.withColumn("apart", col("start") > previous_max_end)
        .withColumn("passage_no", count_if("apart").over(doc_window))
        .groupBy("doc", "passage_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage_no")
    )


def remove_passages(text: str, passages: list[dict]) -> str:
    """Remove passages, sorted by position, from a text without merging separate lines."""
    segments, position = [], 0
    for passage in passages:
        segment = text[position : passage["start"]]
        position = passage["end"]
        if position == len(text):
            segment = segment.rstrip()
        elif (
            segment
            and "\n" in text[passage["start"] : position]
            and not segment.endswith("\n")
        ):
            segment = segment.rstrip() + "\n"
        segments.append(segment)
    return "".join([*segments, text[position:]])


def _remove_passages_batch(texts: pa.Array, passages: pa.Array) -> pa.Array:
    cleaned = (
        ranges and remove_passages(text.as_py(), ranges)
        for text, ranges in zip(texts, passages.to_pylist())
    )
    return pa.array(cleaned, pa.string())


def remove_repeated_passages(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence in a span that also occurs in an earlier document or earlier in the same one.

    Returns all rows with ``text`` rewritten, plus ``removed_passages`` (``start`` and ``end`` offsets into the
    original text) and their total length, ``removed_chars``. Texts that are null, empty or too short for a span
    are unchanged; fully duplicated texts become empty. Duplicate rows count as a single document and are not
    deduplicated against each other. Null ids, ties, other columns and empty tables follow the package conventions.
    """
    passages = sort_array(collect_list(struct("start", "end"))).alias("passages")
    removed_chars = F.sum(col("end") - col("start")).alias("chars")

    def build_columns(annotation: Column) -> dict[str, Column]:
        cleaned = arrow_udf(_remove_passages_batch, "string")(
            when(annotation.isNotNull(), col("text")), annotation["passages"]
        )
        return {
            "text": coalesce(cleaned, "text"),
            "removed_chars": coalesce(annotation["chars"], lit(0)),
            "removed_passages": coalesce(annotation["passages"], array()),
        }

    return annotate_documents(
        documents,
        find_repeated_passages(documents, rule)
        .groupBy("doc")
        .agg(passages, removed_chars),
        build_columns,
    )
