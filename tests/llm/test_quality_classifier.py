"""Tests for boosted tree training, flattened tree scoring and holdout accuracy."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from riskframe.llm.boosting import BoostingSettings, fit_boosted_trees
from riskframe.llm.jobs import classify_quality, quality_model
from riskframe.llm.quality_classifier import (
    filter_by_quality,
    fit_quality_model,
    score_quality,
)
from riskframe.llm.text_statistics import STATISTICS, text_statistics
from riskframe.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    read_input_rows,
    edge_case_rows,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(STATISTICS, text_statistics("A b $1.\nA b $1.\n\nend"), strict=True)
    )
    expected = {
        "chars": 20,
        "words": 7,
        "lines": 3,
        "word_length": 13 / 7,
        "distinct_words": 4 / 7,
    }
    expected |= {
        "repeated_windows": 1 / 5,
        "repeated_lines": 1 / 3,
        "capitals": 0.1,
        "symbols": 0.1,
        "digits": 0.1,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_model_learns_feature_interaction_and_matches_tree_traversal():
    inputs = np.random.default_rng(0).random((3000, 4))
    labels = ((inputs[:, 0] > 0.3) ^ (inputs[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(
        inputs[:2000], labels[:2000], BoostingSettings(trees=20, depth=3)
    )
    assert np.mean((model.probabilities(inputs[2000:]) > 0.5) == labels[2000:]) > 0.98

    def score_by_traversal(row: np.ndarray) -> float:
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert model.probabilities(inputs[:50]) == pytest.approx(
        [score_by_traversal(row) for row in inputs[:50]]
    )


def test_predicts_holdout_labels(spark, large_dir):
    scored = {row.doc_id: row for row in classify_quality(spark, large_dir).collect()}
    assert len(scored) == len(read_input_rows(large_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    holdout = [
        row
        for row in read_input_rows(large_dir, "labels", "doc_id", "quality")
        if scored[row[0]].held_out
    ]
    for label, min_recall in ((1, 0.99), (0, 0.7)):
        assert (
            np.mean(
                [
                    scored[doc_id].predicted == label
                    for doc_id, quality in holdout
                    if quality == label
                ]
            )
            > min_recall
        )


def test_holdout_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    flip_holdout_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) as quality"
    )
    labels = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    labels.selectExpr("doc_id", flip_holdout_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert np.array_equal(
        quality_model(spark, tiny_dir).leaves,
        quality_model(spark, str(tmp_path)).leaves,
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, prose(doc_id, 40 + doc_id) if doc_id % 2 else "$$$ " * (40 + doc_id))
        for doc_id in range(60)
    ] + edge_case_rows()
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (777, 0),
        (9001, 0),
    ]
    documents = table(spark, rows)
    model = fit_quality_model(
        documents, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    scored = score_quality(documents.withColumn("score", documents.text), model)
    assert_extra_columns_preserved(scored)
    scores = [(row.doc_id, row.text, row.score) for row in scored.collect()]
    assert len(scores) == len(rows)
    assert len({score for _, text, score in scores if not (text or "").strip()}) == 1
    assert all(
        (score > 0.5) == ("$" not in text)
        for doc_id, text, score in scores
        if doc_id in range(60)
    )
    filtered = filter_by_quality(documents, model)
    assert filtered.columns == documents.columns and filtered.count() == sum(
        score >= 0.3 for *_, score in scores
    )


def test_training_sample_is_bounded_and_may_be_empty(spark):
    documents = table(spark, [(doc_id, prose(doc_id, 9)) for doc_id in range(40)])
    model = fit_quality_model(
        documents,
        create_small_dataframe(
            spark, [(doc_id, 1) for doc_id in range(40)], LABELS_SCHEMA
        ),
        max_training_rows=9,
    )
    assert model.base == pytest.approx(math.log(9 + 1))
    untrained_model = fit_quality_model(
        table(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score for row in score_quality(documents, untrained_model).collect()
    } == {0.5}
    assert score_quality(table(spark, []), model).isEmpty()
