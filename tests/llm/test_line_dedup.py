"""Tests that the suffix array matches a naive sort and line deduplication removes exactly the later occurrences."""

from __future__ import annotations

import os
import random

import pytest

from riskframe.llm.jobs import dedup_lines
from riskframe.llm.line_dedup import remove_repeated_lines, find_repeated_line_runs
from riskframe.llm.suffix_array import build_suffix_array
from riskframe.llm.workspace import materialize
from riskframe.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    read_input_rows,
    edge_case_rows,
    prose,
    table,
)
from tests.support import assert_rows_equal, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_line_dedup(rows: list[tuple], min_lines: int) -> list[tuple]:
    """Deduplicate lines in one ordered pass, tracking every sliding window seen. Assumes no blank lines."""
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - min_lines + 1):
            window = tuple(line.strip() for line in lines[start : start + min_lines])
            removed.update(range(start, start + min_lines) if window in seen else ())
            seen.add(window)
        cleaned.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return cleaned


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(60)]
    sequences += [[1] * 16, [1] * 9, [0, 1] * 7, sequences[0], sequences[1][1:] + [2]]
    with settings(spark, NO_COALESCE_CONF):
        df = create_small_dataframe(
            spark, enumerate(sequences), "sequence bigint, symbols array<bigint>"
        )
        actual = sorted(build_suffix_array(df, materialize).collect())
    expected = sorted(
        symbols[offset:] for symbols in sequences for offset in range(len(symbols))
    )
    assert [row["index"] for row in actual] == list(range(len(expected)))
    assert [sequences[row.sequence][row.offset :] for row in actual] == expected
    assert [row.lcp for row in actual] == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *expected], expected)
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_matches_reference_on_random_documents(spark, min_lines):
    rng = random.Random(min_lines)
    rows = [
        (i, "\n".join(rng.choices([*"aaabcd", f"own {i}"], k=rng.randint(1, 8))))
        for i in range(120)
    ]
    with settings(spark, NO_COALESCE_CONF):
        cleaned = remove_repeated_lines(table(spark, rows), min_lines)
    assert_rows_equal(
        cleaned.select("doc_id", "text", "removed_lines"),
        reference_line_dedup(rows, min_lines),
    )


def test_deduplicates_boilerplate_line_and_single_line_document(spark):
    notice = prose("notice", 6)
    paragraph = prose("paragraph", 60)
    pages = [(i, f"above {i}\n{notice}\nbelow {i}") for i in range(200)]
    with settings(spark, NO_COALESCE_CONF):
        documents = table(spark, [*pages, (200, paragraph), (201, paragraph)])
        cleaned = remove_repeated_lines(documents)
        runs = find_repeated_line_runs(documents)
    deduplicated_pages = [(i, f"above {i}\nbelow {i}", 1) for i in range(1, 200)]
    expected = [(*pages[0], 0), *deduplicated_pages, (200, paragraph, 0), (201, "", 1)]
    assert_rows_equal(cleaned.select("doc_id", "text", "removed_lines"), expected)
    assert_rows_equal(runs.select("first_line", "last_line"), [(0, 0), *[(1, 1)] * 199])


@pytest.mark.parametrize(
    ("options", "lone_rest", "lone_runs"),
    [
        ({}, "alone\n\n\n", [(0, 0), (2, 2)]),
        ({"min_lines": 2}, "a\nalone\nc\n\n\n", []),
    ],
)
def test_handles_blank_lines_whitespace_overlaps_and_edge_cases(
    spark, options, lone_rest, lone_runs
):
    cases = [
        (1, "a\nb\nc\n\n\nown", "a\nb\nc\n\n\nown", []),
        (2, "x\n\n a \r\n\nb\nc\n\ny\na\nb", "x\n\n\ny", [(2, 5), (8, 9)]),
        (3, "a\nalone\nc\n\n\n", lone_rest, lone_runs),
        (4, "r\nr\nr\nr", "r", [(1, 3)]),
        (5, "b\nc", "", [(0, 1)]),
        (6, "n\nm", "", [(0, 1)]),
        (None, "n\nm", "n\nm", []),
        *((doc_id, text, text, []) for doc_id, text in edge_case_rows()),
    ]
    cleaned = remove_repeated_lines(
        table(spark, [(doc_id, text) for doc_id, text, *_ in cases]), **options
    )
    assert_extra_columns_preserved(cleaned)
    expected = [
        (doc_id, cleaned_text, [{"first_line": a, "last_line": b} for a, b in runs])
        for doc_id, _, cleaned_text, runs in cases
    ]
    assert_rows_equal(cleaned.select("doc_id", "text", "removed_runs"), expected)


def test_removes_very_long_duplicate_run(spark):
    log = "\n".join(f"entry {i}" for i in range(60_000))
    cleaned = remove_repeated_lines(
        table(spark, [(1, log), (2, f"before\n{log}\nafter")])
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text", "removed_lines"),
        [(1, log, 0), (2, "before\nafter", 60_000)],
    )


@pytest.mark.parametrize(("options", "min_lines"), [({}, 1), ({"min_lines": 2}, 2)])
def test_dedup_lines_matches_reference(spark, sample_dir, options, min_lines):
    expected = reference_line_dedup(
        read_input_rows(sample_dir, "documents", "doc_id", "text"), min_lines
    )
    assert_rows_equal(
        dedup_lines(spark, sample_dir, **options).drop("removed_runs"), expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(table(spark, [])).isEmpty()
