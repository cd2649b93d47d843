"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql.functions import length, lit

import corpus_pipeline
from riskframe.operators.frames import create_small_dataframe
from riskframe.sources.tables import write_table
from tests.llm.corpus import (
    unpack_token_ids,
    edge_case_rows,
    reference_token_ids,
    prose,
    table,
)


def write_data_folder(spark, folder, rows, labels, benchmark_items) -> str:
    extra_columns = {
        "n_chars": length("text").cast("bigint"),
        "removed_lines": lit("x"),
    }
    write_table(table(spark, rows).withColumns(extra_columns), str(folder), "documents")
    write_table(
        create_small_dataframe(spark, labels, "doc_id bigint, quality int"),
        str(folder),
        "labels",
    )
    write_table(
        create_small_dataframe(spark, benchmark_items, "item_id bigint, text string"),
        str(folder),
        "benchmark",
    )
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean = {
        doc_id: prose(doc_id, 60 + 5 * doc_id, line=doc_id % 2 * 20)
        for doc_id in range(30)
    }
    low_quality = {
        doc_id: clean[doc_id - 100].replace(" ", "$$$ ") for doc_id in range(100, 130)
    }
    licence = prose("licence", 30, line=10)
    benchmark_text = prose("item", 25)
    injected = {
        200: f"{prose('first', 70)}\n{licence}",
        201: f"{licence}\n{prose('second', 70)}",
        202: clean[5],
        203: f"{clean[20]} more",
        204: f"{prose('leaky', 70)} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    folder = write_data_folder(
        spark,
        tmp_path,
        [*(clean | low_quality | injected).items(), *edge_case_rows()],
        labels,
        [(1, benchmark_text)],
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = (
                docs.dtypes,
                docs.select("doc_id", "text", "n_chars", "removed_lines").collect(),
            )
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    tokens_by_doc = defaultdict(list)
    for segment in sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda segment: segment.start
    ):
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)

    schemas, stage_rows = zip(*stage_inputs.values())
    assert all(schema == schemas[0] for schema in schemas)
    doc_ids = [
        {row.doc_id for row in rows if row.doc_id in range(1000)} for rows in stage_rows
    ]
    assert [before - after for before, after in zip(doc_ids, doc_ids[1:])] == [
        set(low_quality),
        {202},
        {203},
        {204},
    ]
    assert all(
        row.removed_lines == "x" and row.n_chars == len(row.text)
        for row in stage_rows[-1]
        if row.text
    )
    expected = clean | {
        200: injected[200],
        201: prose("second", 70),
        9006: dict(edge_case_rows())[9006],
    }
    assert {doc_id: tokens_by_doc[doc_id] for doc_id in expected} == {
        doc_id: reference_token_ids(text) for doc_id, text in expected.items()
    }
    assert set(tokens_by_doc) == {row.doc_id for row in stage_rows[-1]}


def test_deduplicates_long_line_shared_across_documents(spark, tmp_path):
    unique_texts = {doc_id: prose(doc_id, 60 + 5 * doc_id) for doc_id in range(30)}
    shared_line = prose("shared", 55)
    clean = unique_texts | {
        doc_id: f"{unique_texts[doc_id]}\n{shared_line}" for doc_id in range(0, 30, 3)
    }
    low_quality = {
        doc_id + 100: text.replace(" ", "$$$ ") for doc_id, text in clean.items()
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    folder = write_data_folder(
        spark, tmp_path, (clean | low_quality).items(), labels, [(1, prose("item", 25))]
    )
    tokens_by_doc = defaultdict(list)
    for segment in sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda segment: segment.start
    ):
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)
    assert tokens_by_doc == {
        doc_id: reference_token_ids(text)
        for doc_id, text in (unique_texts | {0: clean[0]}).items()
    }


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [], [])
    ).isEmpty()
