"""Tests that rule counts match the reference SQL and thresholds adapt to each language and source."""

from __future__ import annotations

from pyspark.sql.functions import lit

from riskframe.llm.jobs import apply_quality_rules
from riskframe.llm.quality_rules import (
    RULE_COUNT_COLUMNS,
    filter_by_rules,
    evaluate_rules,
)
from riskframe.llm.quality_rules_sql import BASE_RULES_SQL
from riskframe.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    read_input_rows,
    edge_case_rows,
    query_documents,
    prose,
    table,
)
from tests.support import assert_rows_equal


def table_with_null_lang_and_source(spark, rows):
    return table(spark, rows).withColumns(
        dict.fromkeys(("lang", "source"), lit(None).cast("string"))
    )


def test_rule_counts_match_hand_computed_values(spark):
    repeated_text = prose("half", 15, sentence=99)
    cases = {
        "a b c x a b c": (7, 7, 0, 0, 6, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a a a": (3, 3, 0, 0, 0, True),
        "<é😀>\x0b#\xa0|\n \n \nz\nz\nz ": (5, 10, 4, 1, 0, True),
        " ".join(map(str, range(10, 59))): (49, 98, 0, 0, 0, True),
        " ".join(map(str, range(10, 60))): (50, 100, 0, 0, 0, False),
    }
    results = evaluate_rules(
        table_with_null_lang_and_source(spark, enumerate(cases))
    ).select("doc_id", *RULE_COUNT_COLUMNS, "base_failed")
    assert_rows_equal(
        results, [(doc_id, *row) for doc_id, row in enumerate(cases.values())]
    )
    boundary_rows = [
        (word_count, f"{repeated_text} {prose('rest', word_count)} {repeated_text}")
        for word_count in (29, 30)
    ]
    assert_rows_equal(
        evaluate_rules(table_with_null_lang_and_source(spark, boundary_rows)).select(
            "doc_id", "kept"
        ),
        [(29, False), (30, True)],
    )


def test_job_matches_sql_and_keeps_high_quality_documents(spark, sample_dir):
    results = apply_quality_rules(spark, sample_dir)
    expected = query_documents(BASE_RULES_SQL, sample_dir)
    assert_rows_equal(results.select(*expected.column_names), expected)
    assert results.filter("base_failed and kept").isEmpty()
    kept_by_doc = dict(
        results.filter("not base_failed").select("doc_id", "kept").collect()
    )
    labels = dict(read_input_rows(sample_dir, "labels", "doc_id", "quality"))
    high_quality_kept, low_quality_kept = (
        [
            is_kept
            for doc_id, is_kept in kept_by_doc.items()
            if labels.get(doc_id) == label
        ]
        for label in (1, 0)
    )
    assert (
        sum(high_quality_kept) / len(high_quality_kept) > 0.97
        and sum(low_quality_kept) / len(low_quality_kept) < 0.5
    )


def test_outlier_thresholds_depend_on_source(spark):
    def make_symbol_heavy_text(seed: int) -> str:
        return prose(seed, 80, sentence=2).replace(".", "$")

    rows = [(doc_id, prose(doc_id, 80), "en", "news") for doc_id in range(200)]
    rows += [
        (doc_id, make_symbol_heavy_text(doc_id), "en", "shop")
        for doc_id in range(200, 240)
    ]
    rows += [
        (300, make_symbol_heavy_text(0), "en", "news"),
        (301, make_symbol_heavy_text(1), "en", "tiny"),
        (302, make_symbol_heavy_text(2), "rare", "tiny"),
    ]
    results = evaluate_rules(
        create_small_dataframe(
            spark, rows, "doc_id bigint, text string, lang string, source string"
        )
    )
    assert_rows_equal(
        results.filter("not kept").select("doc_id", "outliers"),
        [(300, ["symbols"]), (301, ["symbols"])],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    filtered = filter_by_rules(
        table_with_null_lang_and_source(spark, edge_case_rows()), min_group=3
    )
    assert_extra_columns_preserved(filtered)
    assert_rows_equal(
        filtered.select("doc_id", "text"),
        [(doc_id, text) for doc_id, text in edge_case_rows() if (text or "").strip()],
    )
    assert evaluate_rules(table_with_null_lang_and_source(spark, [])).isEmpty()
