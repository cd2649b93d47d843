"""Tests that spaced-seed matching finds exactly the same overlaps as a brute-force search of all alignments."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from riskframe.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    contamination_report,
    decontaminate,
)
from riskframe.llm.jobs import find_benchmark_leaks
from riskframe.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    read_input_rows,
    edge_case_rows,
    prose,
    table,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    inverted_index, overlaps = defaultdict(list), []
    for item_id, text in items:
        for item_pos, word in enumerate(tokenize(text)):
            inverted_index[word].append((item_id, len(tokenize(text)), item_pos))
    for doc_id, text in rows:
        matches = defaultdict(list)
        for doc_pos, word in enumerate(tokenize(text)):
            for item_id, item_length, item_pos in inverted_index[word]:
                matches[item_id, min(item_length, 13), doc_pos - item_pos].append(
                    doc_pos
                )
        for (item_id, min_matches, offset), positions in matches.items():
            windows = [
                (first, last)
                for first, last in zip(positions, positions[min_matches - 1 :])
                if last - first < 16
            ]
            if windows and min_matches >= 7:
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        windows[0][0],
                        windows[0][0] - offset,
                        windows[-1][1] - windows[0][0] + 1,
                    )
                )
    return overlaps


def test_overlaps_match_brute_force_with_random_substitutions(spark):
    rng = random.Random(0)
    items = [
        (i, prose(f"item {i}", num_words))
        for i, num_words in enumerate([5, 7, 12, 13, 14, 16, 16, 16, 30, 60])
    ]
    rows = []
    for i in range(400):
        words = rng.choice(items)[1].upper().split()
        for pos in rng.sample(range(len(words)), rng.randint(0, len(words) // 3)):
            words[pos] = "swapped"
        rows.append(
            (
                i,
                f"{prose(i, rng.choice([0, 3, 20]))} {', '.join(words)} {prose(-i, rng.choice([0, 20]))}",
            )
        )
    expected = reference_overlaps(rows, items)
    assert 100 < len(expected) < 300
    assert_rows_equal(
        find_benchmark_overlaps(
            table(spark, rows), create_small_dataframe(spark, items, ITEMS_SCHEMA)
        ).drop("doc"),
        expected,
    )


def test_find_benchmark_leaks_matches_brute_force(spark, tiny_dir):
    rows = read_input_rows(tiny_dir, "documents", "doc_id", "text")
    leaks = defaultdict(set)
    for doc_id, item_id, *_ in reference_overlaps(
        rows, read_input_rows(tiny_dir, "benchmark", "item_id", "text")
    ):
        leaks[doc_id].add(item_id)
    assert leaks
    actual = find_benchmark_leaks(spark, tiny_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert_rows_equal(
        actual,
        [(doc_id, bool(leaks[doc_id]), sorted(leaks[doc_id])) for doc_id, _ in rows],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leak = prose("leak", 20)
    other_leak = prose("other leak", 20)
    benchmark = create_small_dataframe(
        spark,
        [(1, leak), (1, leak), (None, other_leak), (2, None), (3, "")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (None, leak),
        (9005, other_leak),
        (9010, f"{dict(edge_case_rows())[9004]} {leak}"),
        *[(9011, leak)] * 2,
    ]
    cleaned = decontaminate(
        table(spark, edge_case_rows() + contaminated_rows), benchmark
    )
    assert_extra_columns_preserved(cleaned)
    assert_rows_equal(cleaned.select("doc_id", "text"), edge_case_rows())


def test_handles_empty_inputs(spark):
    assert contamination_report(
        table(spark, []),
        create_small_dataframe(spark, [(1, prose(1, 20))], ITEMS_SCHEMA),
    ).isEmpty()
    empty_benchmark_report = contamination_report(
        table(spark, [(1, prose(1, 20))]),
        create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert_rows_equal(empty_benchmark_report, [(1, False, [], 0)])


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss some windows"):
        SeedFamily(masks=("1111111",))
