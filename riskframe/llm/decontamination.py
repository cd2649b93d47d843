"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A seed is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored. The masks are
chosen so that, for any placement of the allowed substitutions in a window, at least one mask avoids them all.
Joining on seeds therefore finds every such overlap, and comparing each hit's context removes false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskframe.llm.documents import (
    document_key,
    select_keyed_texts,
    let,
    exclude_documents,
)
from riskframe.llm.groups import salted_join, disable_broadcast
from riskframe.llm.workspace import materialize, workspace
from riskframe.operators.bloom import filter_bloom_matches


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks that detect every ``window`` of words with at most ``substitutions`` mismatches."""

    masks: tuple[str, ...] = ("1111111", "1110010111", "110010100111", "11100010010011")
    window: int = 16
    substitutions: int = 3

    def __post_init__(self) -> None:
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("A mask must begin and end with 1")
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_bits in combinations(
            [1 << pos for pos in range(self.window)], self.substitutions
        ):
            if all(placement & sum(mismatch_bits) for placement in placements):
                raise ValueError(
                    f"The masks miss some windows with {self.substitutions} substitutions"
                )

    @property
    def lookback(self) -> int:
        """The maximum number of words between the start of a window and a seed it contains."""
        return self.window - min(map(len, self.masks))


def _generate_seeds(texts: DataFrame, family: SeedFamily) -> DataFrame:
    """Return one row per ``doc``, position (``place``) and mask. ``words`` holds word hashes, left-padded with nulls."""
    words = array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    padding = array_repeat(lit(None).cast("bigint"), family.lookback)
    hashed = texts.select(
        "doc",
        concat(padding, transform(words, lambda word: xxhash64(word))).alias("words"),
    )
    start = col("place") + family.lookback

    def compute_seed(mask: str) -> Column:
        selected_words = (
            get("words", start + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return when(
            start + len(mask) <= size("words"),
            xxhash64(lit(int(mask, 2)), *selected_words),
        )

    positions = sequence(lit(0), greatest(size("words") - family.window, lit(0)))
    seeds = array(*map(compute_seed, family.masks))
    return hashed.withColumn("place", explode(positions)).withColumn(
        "seed", explode(seeds)
    )


def _find_matching_span(family: SeedFamily) -> Column:
    """Return the ``first`` and ``last`` positions in a hit's context of windows with enough matches, or nulls if none."""
    min_matches = least(lit(family.window - family.substitutions), "item_words")

    def compute_span(matches: Column) -> Column:
        starts = F.filter(
            matches,
            lambda pos, i: get(matches, i + min_matches - 1) - pos < family.window,
        )
        ends = F.filter(
            matches,
            lambda pos, i: pos - get(matches, i - min_matches + 1) < family.window,
        )
        return struct(array_min(starts).alias("first"), array_max(ends).alias("last"))

    match_positions = transform(
        "around", lambda word, i: when(word == get("item_around", i), i)
    )
    return let(array_compact(match_positions), compute_span)


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Find overlaps between documents and the ``text`` of benchmark items, identified by ``item_id``.

    Words are runs of letters and digits, compared case-insensitively. By default an overlap requires 13 matches
    within 16 aligned words. An item of 7 to 12 words must match in full. Shorter items are not evidence of
    contamination and, like null or empty texts, never match.

    Returns one row per ``doc``, item and alignment, with ``doc_id``, ``item_id``, the zero-based word offsets
    ``doc_start`` and ``item_start``, and ``n_words`` up to the last matching word. Duplicate rows in either input
    count once, null ids are valid, and no other columns are read. If either input is empty, so is the result.
    """
    context = F.slice("words", col("place") + 1, family.lookback + family.window)
    items = select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    with workspace(documents.sparkSession) as store:
        benchmark_seeds = store(
            _generate_seeds(items, family)
            .filter("seed is not null")
            .select(
                "seed",
                col("doc").alias("item"),
                col("place").alias("item_place"),
                context.alias("item_around"),
                (size("words") - family.lookback).alias("item_words"),
            )
        )
        # A bounded-size Bloom filter drops nearly all corpus seeds map-side, before any shuffle.
        candidates = filter_bloom_matches(
            _generate_seeds(select_keyed_texts(documents), family),
            benchmark_seeds,
            col("seed"),
        )
        hits = salted_join(
            store(candidates.select("seed", "doc", "place", context.alias("around"))),
            benchmark_seeds,
            ["seed"],
            ["doc"],
        )
        verified = hits.select("*", inline(array(_find_matching_span(family)))).filter(
            "first is not null"
        )
        context_start = col("place") - family.lookback
        aligned = verified.groupBy(
            "doc", "item", (col("place") - col("item_place")).alias("shift")
        ).agg(
            F.min(context_start + col("first")).alias("doc_start"),
            F.max(context_start + col("last")).alias("doc_last"),
        )
        return materialize(
            aligned.selectExpr(
                "doc",
                "doc.doc_id",
                "item.doc_id as item_id",
                "doc_start",
                "doc_start - shift as item_start",
                "doc_last - doc_start + 1 as n_words",
            )
        )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and ``longest_overlap``."""
    overlap_stats = (
        find_benchmark_overlaps(documents, benchmark, family)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("n_words").alias("longest"),
        )
    )
    return (
        documents.select(document_key().alias("doc"))
        .join(disable_broadcast(overlap_stats), "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "longest is not null as contaminated",
            "coalesce(item_ids, array()) as item_ids",
            "coalesce(longest, 0) as longest_overlap",
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_benchmark_overlaps`, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_overlaps(documents, benchmark, family)
    )
