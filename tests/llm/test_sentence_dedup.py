"""Tests that duplicate sentence spans are removed while first occurrences and short incidental repeats are kept."""

from __future__ import annotations

import random

import pytest

from riskframe.llm.jobs import dedup_passages
from riskframe.llm.sentence_dedup import (
    SpanRule,
    remove_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    read_input_rows,
    edge_case_rows,
    prose,
    table,
)
from tests.support import assert_rows_equal, settings


def covered_characters(rows: list[tuple]) -> dict[int, set[int]]:
    """Return each document's character offsets covered by duplicate spans, using a sequential scan in ID order."""
    seen, duplicate_offsets = set(), {}
    for doc_id, text in sorted(rows):
        sentences, duplicate_offsets[doc_id] = list(SpanRule().split(text)), set()
        for first_index, (start, _, _) in enumerate(sentences):
            words = ()
            for sentence_count, (_, end, sentence_words) in enumerate(
                sentences[first_index : first_index + 24], start=1
            ):
                words += tuple(sentence_words)
                if len(words) >= 24 or (sentence_count >= 3 and len(words) >= 16):
                    duplicate_offsets[doc_id].update(
                        range(start, end) if words in seen else ()
                    )
                    seen.add(words)
                    break
    return duplicate_offsets


def test_splits_at_terminators_line_breaks_and_commas_in_long_sentences():
    text = f'Pi is 3.14, "no?" Yes!\nNew line\n\n好。好 {"x " * 15}y, {"z " * 9}'
    sentences = [" ".join(words) for _, _, words in SpanRule().split(text)]
    assert sentences == [
        'Pi is 3.14, "no?"',
        "Yes!",
        "New line",
        "好。",
        f"好 {'x ' * 15}y,",
        " ".join("z" * 9),
    ]


@pytest.mark.parametrize("vocabulary", [1, 3, 5000])
def test_unpunctuated_fifty_word_overlap_always_yields_matching_span(vocabulary):
    rng = random.Random(vocabulary)

    def sample_words(count: int) -> list[str]:
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]

    for _ in range(300):
        passage = sample_words(50)
        texts = [
            separator.join(
                [
                    *sample_words(rng.randrange(40)),
                    *passage,
                    *sample_words(rng.randrange(40)),
                ]
            )
            for separator in (" ", " \t")
        ]
        first_digests, second_digests = (
            {digest for _, _, digest in SpanRule().spans(text)} for text in texts
        )
        assert first_digests & second_digests
        assert (
            "".join(texts[1][start:end] for start, end, _ in SpanRule().split(texts[1]))
            == texts[1]
        )


def test_removes_only_duplicated_words_from_unpunctuated_text(spark):
    passage, a, b, c = (
        prose(seed, 80, sentence=1000) for seed in ("passage", "a", "b", "c")
    )
    rows = [(1, f"{a} {passage}"), (2, f"{b} {passage} {c}")]
    texts = dict(
        remove_repeated_passages(table(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts[1] == rows[0][1] and texts[2].startswith(b) and texts[2].endswith(c)
    assert len(texts[2].split()) < 2 * 80 + 2 * SpanRule().phrase_words


@pytest.mark.parametrize(
    ("text", "cut", "rest"),
    [
        ("A. B. C.", (3, 6), "A. C."),
        ("A. B.\nC.", (3, 6), "A.\nC."),
        ("A. B.", (3, 5), "A."),
        ("A.\nB.", (0, 3), "B."),
    ],
)
def test_passage_removal_preserves_line_boundaries(text, cut, rest):
    assert remove_passages(text, [{"start": cut[0], "end": cut[1]}]) == rest


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_removes_duplicates_regardless_of_batch_size(spark, batch_rows):
    passage, a, b, c = (prose(seed, 54) for seed in ("passage", "a", "b", "c"))
    first_sentence = passage[: passage.index(".") + 1]
    cases = [
        (1, f"{a} {passage}", f"{a} {passage}"),
        (2, f"{passage.replace(' ', '  ')}\n{b}", b),
        (
            3,
            f"Pasted mid {passage} Then more.",
            f"Pasted mid {first_sentence} Then more.",
        ),
        (4, f"{c} {c} {c}", c),
        (5, "Yes. No. Maybe.", "Yes. No. Maybe."),
        (6, "Yes. No. Maybe.", "Yes. No. Maybe."),
        *((doc_id, passage, "") for doc_id in range(10, 40)),
        *((doc_id, text, text) for doc_id, text in edge_case_rows()),
        (9010, dict(edge_case_rows())[9004], ""),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        deduplicated = remove_repeated_passages(
            table(spark, [(doc_id, text) for doc_id, text, _ in cases])
        )
        assert_rows_equal(
            deduplicated.select("doc_id", "text"),
            [(doc_id, expected) for doc_id, _, expected in cases],
        )
    assert_extra_columns_preserved(deduplicated)


def test_job_matches_sequential_reference(spark, sample_dir):
    texts = dict(read_input_rows(sample_dir, "documents", "doc_id", "text"))
    rows = dedup_passages(spark, sample_dir).collect()
    removed_offsets = {
        row.doc_id: {
            offset
            for start, end in row.removed_passages
            for offset in range(start, end)
        }
        for row in rows
    }
    assert removed_offsets == covered_characters(list(texts.items()))
    assert all(row.removed_chars == len(removed_offsets[row.doc_id]) for row in rows)
    assert all(
        (row.text == texts[row.doc_id]) == (not row.removed_chars) for row in rows
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()
