"""Tests for training jobs: options propagate to preprocessing, and reported metrics are consistent with model scores."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe import cli
from riskframe.plans import cleaning, training
from riskframe.plans.common_sql import TRAIN_JOINED
from riskframe.sources.model_store import load_preparation
from riskframe.sources.tables import read_table
from tests.support import assert_rows_equal, run_sql, write_tables

PERIOD_SECONDS = 30 * 86_400
HASH_SPLIT_PREDICATE = "('0x' || md5(transaction_id::VARCHAR)[:8])::BIGINT % 100 < 50"


def test_null_threshold_and_train_share_are_configurable(spark, awkward_dir, tmp_path):
    arguments = [
        "--input",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--max-null-share",
        "1",
        "--train-share",
        "0.5",
    ]
    cli.run(
        spark, cli.parse_arguments(["prepare_training_data", *arguments, "--show", "0"])
    )
    assert load_preparation(spark, str(tmp_path)).dropped == []
    splits_df = read_table(spark, str(tmp_path), "prepared").selectExpr(
        "transaction_id", "split_name = 'train'"
    )
    assert_rows_equal(
        splits_df,
        run_sql(
            f"SELECT transaction_id, {HASH_SPLIT_PREDICATE} FROM {TRAIN_JOINED}",
            awkward_dir,
        ),
    )


def test_median_imputation_is_exact_beyond_double_precision(spark, tmp_path):
    card_id = 2**53 + 1
    payments = [
        {
            "transaction_id": txn_id,
            "is_fraud": 0,
            "card1": card_id if txn_id % 2 else None,
        }
        for txn_id in range(9)
    ]
    data_dir = write_tables(tmp_path, train_transaction=payments)
    assert_rows_equal(
        cleaning.impute_median_train_only(spark, data_dir).select("card1"),
        [(card_id,)] * 9,
    )
    cleaning.prepare_training_data(spark, data_dir, data_dir)
    assert_rows_equal(
        read_table(spark, data_dir, "prepared").select("card1"), [(card_id,)] * 9
    )


def test_backtest_trains_only_on_earlier_periods(spark, tmp_path, empty_dir):
    def payments(
        period: int, count: int, fraud_amount: float | None, **extra_fields
    ) -> list[dict]:
        """Build payments with amounts alternating between 1 and 900, labeling those equal to ``fraud_amount`` as fraud."""
        amounts = enumerate([1.0, 900.0] * (count // 2), start=1000 * period)
        fields = ("transaction_id", "transaction_amt", "is_fraud", "transaction_dt")
        return [
            dict(
                zip(
                    fields,
                    (
                        txn_id,
                        amount,
                        int(amount == fraud_amount),
                        period * PERIOD_SECONDS,
                    ),
                ),
                **extra_fields,
            )
            for txn_id, amount in amounts
        ]

    rows = [
        *payments(-1, 4, None),
        *payments(1, 60, 900),
        *payments(2, 40, 900, c1=1.0),
        *payments(4, 10, 1),
    ]
    data_dir = write_tables(
        tmp_path, train_transaction=[*rows, {"transaction_id": 7, "is_fraud": 1}]
    )
    assert_rows_equal(
        training.backtest_by_period(spark, data_dir, data_dir),
        [
            (2, 64, 30, 40, 20, 13, 20, 0, 0, 20, 1.0, 1.0, 1.0, 1.0),
            (4, 104, 50, 10, 5, 14, 0, 5, 5, 0, 0.0, 0.0, 0.0, 0.25),
        ],
    )
    assert_rows_equal(
        read_table(spark, data_dir, "backtest_scores").groupBy("period_no").count(),
        [(2, 40), (4, 10)],
    )
    assert training.backtest_by_period(spark, empty_dir).isEmpty()


def test_backtest_roc_auc_is_high_in_periods_with_enough_fraud_cases(spark, large_dir):
    periods = training.backtest_by_period(spark, large_dir).collect()
    auc_scores = [
        row.roc_auc for row in periods if min(row.train_fraud, row.holdout_fraud) >= 100
    ]
    assert auc_scores and min(auc_scores) > 0.75
