"""Text features for the quality classifier. None of them depends on a language-specific vocabulary."""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa

# Unicode categories (or category prefixes) whose character fractions are features: uppercase letters, other
# letters, digits, punctuation, symbols and spaces. All remaining characters fall into one extra bucket.
_CHARACTER_CATEGORIES = ("Lu", "L", "N", "P", "S", "Z")
_BMP_SIZE = 0x10000

STATISTICS = (
    *(
        "chars",
        "words",
        "lines",
        "word_length",
        "word_length_spread",
        "longest_word",
        "short_words",
        "line_words",
    ),
    *(
        "distinct_words",
        "commonest_word",
        "repeated_windows",
        "repeated_lines",
        "finished_lines",
        "stops",
        "entropy",
    ),
    *(
        "capitals",
        "letters",
        "digits",
        "punctuation",
        "symbols",
        "spaces",
        "other_characters",
    ),
)


@cache
def _build_category_lookup() -> np.ndarray:
    def get_category_index(category: str) -> int:
        return next(
            index
            for index, prefix in enumerate((*_CHARACTER_CATEGORIES, ""))
            if category.startswith(prefix)
        )

    return np.array(
        [
            get_category_index(unicodedata.category(chr(code_point)))
            for code_point in range(_BMP_SIZE)
        ],
        np.uint8,
    )


def text_statistics(text: str | None) -> list[float]:
    """Compute the :data:`STATISTICS` for a whole text. Returns all zeros if it has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    num_trigrams = len(words) - 2
    code_points = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), _BMP_SIZE - 1
    )
    category_counts = np.bincount(
        _build_category_lookup().take(code_points),
        minlength=len(_CHARACTER_CATEGORIES) + 1,
    )
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8))
    byte_probs = byte_counts[byte_counts > 0] / byte_counts.sum()
    return [
        len(text),
        len(words),
        len(lines),
        word_lengths.mean(),
        word_lengths.std(),
        word_lengths.max(),
        np.count_nonzero(word_lengths <= 3) / len(words),
        len(words) / len(lines),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        (
            1 - len(set(zip(words, words[1:], words[2:]))) / num_trigrams
            if num_trigrams > 0
            else 0.0
        ),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((".", "?", '"')) for line in lines) / len(lines),
        text.count(".") / len(words),
        -(byte_probs @ np.log2(byte_probs)),
        *(category_counts / len(text)),
    ]


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of statistics per text."""
    matrix = np.empty((len(texts), len(STATISTICS)))
    for row, text in enumerate(texts):
        matrix[row] = text_statistics(text.as_py())
    return matrix
