"""Tests comparing reports on small synthetic datasets with hand-calculated values."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from riskframe.plans import dashboard, profiling
from tests.support import assert_rows_equal, write_tables

# (label, probability, product, amount): three fraud rows, three legitimate rows, and two with a null label or score.
SCORES = [
    (1, 0.9, "W", 600.0),
    (0, 0.8, "W", 500.0),
    (1, 0.8, "C", None),
    (1, 0.3, "W", 1.0),
    (0, 0.25, None, 1.0),
]
SCORES += [(0, 0.2, "C", 1.0), (None, 0.7, "W", 1.0), (1, None, "W", 1.0)]


def write_holdout_dir(folder, scores) -> str:
    fields = ("is_fraud", "probability", "product_cd", "transaction_amt")
    return write_tables(
        folder,
        holdout_scores=[
            dict(zip(fields, row), run_id="r", model_name="m") for row in scores
        ],
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = write_holdout_dir(tmp_path_factory.mktemp("scores"), SCORES)
    return lambda job: job(spark, folder).drop("run_id", "model_name")


def test_risk_bands(spark, tmp_path):
    scores = [
        (None, 10.0),
        (0.2, math.nan),
        (0.25, 1.0),
        (0.5, 2.0),
        (0.6, 6.0),
        (0.75, None),
    ]
    served_scores = [
        {"batch_id": 1, "probability": p, "transaction_amt": amount}
        for p, amount in scores
    ]
    result_df = dashboard.risk_bands(
        spark, write_tables(tmp_path, served_scores=served_scores)
    )
    assert_rows_equal(
        result_df,
        [
            (1, "low", 2, 0, 0.1, 10.0),
            (1, "medium", 3, 1, 0.45, 3.0),
            (1, "high", 1, 1, 0.75, None),
        ],
    )


def test_score_drift(spark, tmp_path):
    score_by_day = {1: 0.05, 8: 0.95, 15: 1.0, 23: 0.5, 24: None}
    served_scores = [
        {"scored_at": datetime(2025, 1, day, 23), "probability": p}
        for day, p in score_by_day.items()
        for _ in range(5)
    ]
    # Five rows with a pseudocount of 0.5 in each of ten bins give proportions of 0.55 and 0.05, swapped from day 1 to day 8.
    expected = [
        (1, 0, None, None),
        (8, 5, math.log(11), True),
        (15, 5, 0.0, False),
        (23, 0, None, None),
    ]
    result_df = dashboard.score_drift(
        spark, write_tables(tmp_path, served_scores=served_scores)
    )
    assert_rows_equal(
        result_df, [(date(2025, 1, day), 5, *metrics) for day, *metrics in expected]
    )


def test_column_signal(spark, tmp_path):
    fields = ("transaction_id", "is_fraud", "c1", "c2", "c3")
    rows = [
        (1, 1, 3.0, 1.0, 5.0),
        (2, 1, 2.0, 1.0, None),
        (3, 0, 2.0, 9.0, math.nan),
        (4, 0, 1.0, 8.0, None),
    ]
    payments = [dict(zip(fields, row)) for row in rows]
    duplicate_identities = [{"transaction_id": 3}] * 2
    result_df = profiling.column_signal(
        spark,
        write_tables(
            tmp_path, train_transaction=payments, train_identity=duplicate_identities
        ),
    )
    assert_rows_equal(
        result_df,
        [("c1", 5, 2, 5 / 6, 2 / 3), ("c2", 5, 2, 0.0, 1.0), ("c3", 1, 1, None, None)],
    )
