"""Tests for query planning at scale: column pruning, predicate pushdown, repartitioning and session defaults."""

from __future__ import annotations

import re
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskframe.cli import JOBS
from riskframe.execution import (
    WIDE_ROW_CONFIG,
    session_defaults,
    repartition_small_input,
)
from tests.support import physical_plan, settings


def test_wide_table_scan_prunes_unused_columns(spark, tiny_dir):
    plan = physical_plan(JOBS["feat_amount"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<transaction_id:bigint,transaction_amt:double,card1:bigint>"
        in plan
    )


def test_fraud_filter_is_pushed_down_to_scan(spark, tiny_dir):
    assert "GreaterThan(probability,0.5)" in physical_plan(
        JOBS["flagged_rows"](spark, tiny_dir)
    )


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (40, False)])
def test_small_input_is_repartitioned_only_if_unsplittable(
    spark, tmp_path, row_groups, shuffled
):
    num_rows = 4_000_000
    path = tmp_path / "a table.parquet"
    pq.write_table(
        pa.table({"id": range(num_rows)}),
        path,
        row_group_size=num_rows // row_groups,
        compression="none",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            "Exchange"
            in physical_plan(repartition_small_input(spark.read.parquet(str(path))))
        ) == shuffled


def test_session_defaults_preserve_explicit_config_and_are_unset_on_exit(spark):
    explicit_key, default_key = WIDE_ROW_CONFIG
    with settings(spark, {explicit_key: "1024"}):
        with session_defaults(spark, WIDE_ROW_CONFIG):
            assert (spark.conf.get(explicit_key), spark.conf.get(default_key)) == (
                "1024",
                WIDE_ROW_CONFIG[default_key],
            )
        assert (spark.conf.get(explicit_key), spark.conf.get(default_key, None)) == (
            "1024",
            None,
        )


def test_session_default_stays_set_until_last_overlapping_context_exits(spark):
    config_key = next(iter(WIDE_ROW_CONFIG))
    with ExitStack() as stack:
        with session_defaults(spark, WIDE_ROW_CONFIG):
            stack.enter_context(session_defaults(spark, WIDE_ROW_CONFIG))
        assert spark.conf.get(config_key, None) == WIDE_ROW_CONFIG[config_key]
    assert spark.conf.get(config_key, None) is None
