"""Rule-based quality filtering with adaptive thresholds per language and source.

A word length that is normal in German is unusual in English, and forums use more symbols than newspapers, so
signals have no fixed cutoffs. Approximate quartiles are computed per language and source, and a document fails
if it falls far outside them. Unlike trimming a fixed percentile, this drops nothing from a clean group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    percentile_approx,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskframe.llm.documents import (
    WHITESPACE_CHARS,
    document_key,
    let,
    text_or_empty,
    exclude_documents,
)
from riskframe.llm.groups import salted_join
from riskframe.llm.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RULE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_WINDOW_WORDS = 3
_SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` is a floor on the interquartile range (IQR) for near-constant groups."""

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes equal n-grams adjacent in O(n log n)."""

    def hash_ngram(_: Column, position: Column) -> Column:
        digest = xxhash64(
            *(words[position + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(digest.alias("digest"), position.alias("place"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["digest"].isin(
                get(ngrams, i - 1)["digest"], get(ngrams, i + 1)["digest"]
            )

        starts = F.filter(ngrams, is_duplicate)["place"]
        positions = flatten(
            transform(starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1))
        )
        return size(array_distinct(positions))

    start_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    return let(sort_array(transform(start_words, hash_ngram)), count_covered_words)


def compute_rule_counts(documents: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the rules, along with each row's ``doc``, ``language`` and ``origin``."""

    def count_matching_chars(pattern: str) -> Column:
        return length("text") - length(regexp_replace("text", pattern, ""))

    parsed = documents.select(
        document_key().alias("doc"),
        struct(col("lang").alias("name")).alias("language"),
        struct(col("source").alias("name")).alias("origin"),
        text_or_empty().alias("text"),
        array_remove(split(text_or_empty(), f"[{WHITESPACE_CHARS}]+"), "").alias(
            "words"
        ),
        F.filter(
            split(text_or_empty(), "\n"),
            lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
        ).alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return parsed.select(
        "doc",
        "language",
        "origin",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )


def compute_adaptive_limits(
    counts: DataFrame, iqr_factor: float, min_group: int
) -> DataFrame:
    """Compute bounds per ``language`` and ``origin``, as one ``low``/``high`` struct column per signal.

    Each task builds quantile sketches of its own rows, so only the sketches are shuffled and merged. A group with
    fewer than ``min_group`` texts falls back to its language's quartiles, or has no limits if that is also too small.
    """

    def approx_quartiles(signal: QualitySignal) -> Column:
        return percentile_approx(signal.value(), [0.25, 0.75], _SKETCH_ACCURACY).alias(
            signal.name
        )

    def aggregate_quartiles(name: str) -> Column:
        return when(
            count_if(col("n_words") > 0) >= min_group,
            struct(*map(approx_quartiles, SIGNALS)),
        ).alias(name)

    def compute_bounds(signal: QualitySignal) -> Column:
        q1, q3 = (coalesce("own", "inherited")[signal.name][i] for i in (0, 1))
        margin = iqr_factor * greatest(q3 - q1, lit(signal.least_spread))
        lower_bound = q1 - margin if signal.two_sided else lit(0.0)
        return struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    by_group = counts.groupBy("language", "origin").agg(aggregate_quartiles("own"))
    by_language = counts.groupBy("language").agg(aggregate_quartiles("inherited"))
    return salted_join(by_group, by_language, ["language"], ["origin"]).select(
        "language", "origin", *map(compute_bounds, SIGNALS)
    )


def evaluate_rules(
    documents: DataFrame, iqr_factor: float = 3.0, min_group: int = 30
) -> DataFrame:
    """Evaluate the quality rules for every row of a documents table that also has ``lang`` and ``source``.

    Returns ``doc``, ``doc_id``, the :data:`RULE_COUNT_COLUMNS`, ``base_failed`` (the text is too short or mostly
    repetition), ``outliers`` (the signals more than ``iqr_factor`` IQRs outside their quartiles), and ``kept``
    if neither check fails. Bounds are inclusive.

    A null or empty text has zero counts and fails. A null language or source forms its own group. Duplicate
    rows are each counted and evaluated. No other column is read, and an empty table returns no rows.
    """
    counts = materialize(compute_rule_counts(documents))
    with_limits = salted_join(
        counts,
        compute_adaptive_limits(counts, iqr_factor, min_group),
        ["language", "origin"],
        ["doc"],
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        limits = col(signal.name)
        return when(
            ~signal.value().between(limits["low"], limits["high"]), lit(signal.name)
        )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    outliers = array_compact(array(*map(flag_outlier, SIGNALS)))
    return with_limits.select(
        "doc",
        "doc.doc_id",
        *RULE_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
    )


def filter_by_rules(
    documents: DataFrame, iqr_factor: float = 3.0, min_group: int = 30
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_rules`, preserving all columns."""
    return exclude_documents(
        documents, evaluate_rules(documents, iqr_factor, min_group).filter("not kept")
    )
