"""Tests for memory usage, disk usage and per-task load as input tables grow."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.ml.linalg import Vectors

from riskframe.execution import temporary_local_checkpoint
from riskframe.operators import bloom, encoding, identity
from riskframe.operators.classifiers import boosted_trees
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.identity import Payments
from riskframe.operators.vectors import non_zero_entries
from riskframe.operators.vocabulary import Vocabulary, with_category_indexes
from riskframe.plans import training
from riskframe.plans.encoding import prepare_linear, prepare_tree
from riskframe.sources.payments import read_labelled, read_payments
from tests.support import (
    NO_BROADCASTS,
    assert_rows_equal,
    physical_plan,
    settings,
    write_tables,
)

MONTH_SECONDS = 30 * 86_400


@pytest.fixture(scope="module")
def payments_dir(tmp_path_factory) -> str:
    """Write three months of synthetic payments, with an identity record for every second payment."""
    payments = [
        {
            "transaction_id": i,
            "is_fraud": i % 2,
            "transaction_dt": i % 3 * MONTH_SECONDS,
            "transaction_amt": 1.0 + i,
        }
        for i in range(120)
    ]
    identities = [{"transaction_id": i, "id_01": float(i)} for i in range(0, 120, 2)]
    return write_tables(
        tmp_path_factory.mktemp("payments"),
        train_transaction=payments,
        train_identity=identities,
    )


def test_fits_that_saturate_cluster_run_sequentially(spark, payments_dir, monkeypatch):
    original_fit = training._scored_holdout
    fit_intervals = []

    def timed_fit(estimator, vectors):
        start = time.monotonic()
        scored_df = original_fit(estimator, vectors)
        fit_intervals.append((start, time.monotonic()))
        return scored_df

    monkeypatch.setattr(training, "_scored_holdout", timed_fit)
    monkeypatch.setattr(training, "boosted_trees", lambda: boosted_trees(iterations=2))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(encoding, "_MAX_PARTITION_ROWS", 50)
    training.analyze_training_run(spark, payments_dir)
    timestamps = [timestamp for interval in fit_intervals for timestamp in interval]
    assert len(fit_intervals) == 4 and timestamps == sorted(timestamps)
    assert [
        encoding.get_max_concurrent_fits(spark, num_rows, 4)
        for num_rows in (0, 25, 50, 51, 10**9)
    ] == [4, 4, 2, 1, 1]


def test_backtest_unpersists_vectors_before_next_period(
    spark, payments_dir, monkeypatch
):
    original_fit = training._scored_holdout
    vector_dfs = []
    persisted_flags = []

    def fit_spy(estimator, vectors):
        vector_dfs.append(vectors.rows)
        persisted_flags.append([df.storageLevel.useDisk for df in vector_dfs])
        return original_fit(estimator, vectors)

    monkeypatch.setattr(training, "_scored_holdout", fit_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(encoding, "_MAX_PARTITION_ROWS", 50)
    assert training.backtest_by_period(spark, payments_dir).count() == 2
    assert persisted_flags == [[True], [False, True]]
    assert not any(df.storageLevel.useDisk for df in vector_dfs)


def test_temporary_local_checkpoint_cleans_up_block_files(spark):
    def list_block_files() -> set[Path]:
        local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
        return {
            file
            for block_type in ("shuffle", "rdd")
            for file in local_dir.glob(f"blockmgr-*/*/{block_type}_*")
        }

    existing_files = list_block_files()
    with temporary_local_checkpoint(
        spark.range(0, 100, 1, 2).repartition(3, "id")
    ) as df:
        assert len(df.collect()) == 100
        new_files = list_block_files() - existing_files
    assert {file.name.split("_")[0] for file in new_files} == {"shuffle", "rdd"}
    assert not new_files & list_block_files()


def test_indexing_frequent_categories_scans_once_without_sort(spark):
    entries = [
        ("device", category, i) for i, category in enumerate(["common", "0", "=0", ""])
    ]
    vocabulary_df = create_small_dataframe(
        spark, entries, "column_name string, category string, category_no int"
    )
    rare_categories = "array('0', '=0', '', 'unseen')"
    df = spark.range(0, 8_000, 1, 8).selectExpr(
        "id", f"array(nvl(get({rare_categories}, int(id)), 'common')) as categories"
    )
    indexed_df = Vocabulary.of(vocabulary_df, ["device"], head_size=1).with_indexes(df)
    plan = physical_plan(indexed_df)
    assert plan.count("Range (") == 1 and "Sort" not in plan
    assert_rows_equal(
        indexed_df.selectExpr("id", "indexes[0]"),
        [(i, i + 1 if i < 4 else 0) for i in range(8_000)],
    )
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        task_counts_df = (
            indexed_df.selectExpr("spark_partition_id() as task", "indexes")
            .groupBy("task", "indexes")
            .count()
        )
        assert max(row["count"] for row in task_counts_df.collect()) <= 4_000


def test_identity_join_uses_shuffled_hash_join_without_sort(spark, payments_dir):
    with settings(spark, NO_BROADCASTS):
        data = read_labelled(spark, payments_dir)
        for df in (data.payments.joined(), encoding.build_tree_feature_arrays(data)):
            plan = physical_plan(df)
            assert (
                "ShuffledHashJoin" in plan
                and "BuildRight" in plan
                and "Sort" not in plan
            )


def test_join_partition_count_scales_with_payment_count(
    spark, payments_dir, monkeypatch
):
    monkeypatch.setattr(identity, "_ROWS_PER_JOIN_TASK", 3, raising=False)
    assert (
        read_payments(spark, payments_dir, "train").joined().rdd.getNumPartitions()
        >= 40
    )


def test_payments_without_identity_keep_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(identity, "_ROWS_PER_JOIN_TASK", 100)
    transactions = spark.range(0, 4_000, 1, 4).selectExpr(
        "id as transaction_id", "id div 1000 as read_by"
    )
    identities = spark.range(0, 4_000, 4).selectExpr(
        "id as transaction_id", "id as fact"
    )
    joined_rows = (
        Payments(transactions, identities)
        .joined()
        .selectExpr("*", "spark_partition_id() as task")
        .collect()
    )
    assert len(joined_rows) == 4_000
    assert (
        len({(row.read_by, row.task) for row in joined_rows if row.fact is None}) == 4
    )


@pytest.mark.parametrize(
    ("key_type", "filter_cells"), [("bigint", 2**22), ("bigint", 16), ("double", 2**22)]
)
def test_bloom_filtered_join_matches_plain_left_join(
    spark, monkeypatch, key_type, filter_cells
):
    monkeypatch.setattr(identity, "_ROWS_PER_JOIN_TASK", 1_000)
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    transactions = spark.range(6_000).selectExpr(
        "id as own", "if(id % 4 = 0, 4, nullif(id div 3, 1)) transaction_id"
    )
    join_key_expr = (
        f"{key_type}(if(id % 2 = 0, 8, nullif(id div 4 * 5, 5))) as transaction_id"
    )
    identities = spark.range(2_400).selectExpr(join_key_expr, "id as fact")
    joined_df = Payments(transactions, identities).joined()
    expected_df = transactions.join(identities, "transaction_id", "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, expected_df)


@pytest.mark.parametrize("job", [prepare_tree, prepare_linear])
def test_vectors_are_written_partitioned_by_split_without_sort(
    spark, payments_dir, tmp_path, job
):
    vectors = job(spark, payments_dir, str(tmp_path))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    recent_executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(5)
    )
    plans = [
        recent_executions.apply(i).physicalPlanDescription()
        for i in range(recent_executions.size())
    ]
    (write_plan,) = (
        plan for plan in plans if "WriteFiles" in plan and "_vectors.parquet" in plan
    )
    assert "Sort" not in write_plan
    assert sorted(split_dir.name for split_dir in tmp_path.glob("*/split_name=*")) == [
        "split_name=holdout",
        "split_name=train",
    ]
    assert vectors.count() == 120


@pytest.mark.parametrize(("broadcast_keys", "passes"), [(100, 1), (2, 2)])
def test_duplicate_identity_keys_need_extra_scan_only_above_broadcast_limit(
    spark, monkeypatch, broadcast_keys, passes
):
    monkeypatch.setattr(identity, "_BROADCAST_KEYS", broadcast_keys, raising=False)
    transactions = spark.range(60).selectExpr(
        "id as wide", "nullif(id div 2, 1) as transaction_id"
    )
    identities = spark.range(31).selectExpr(
        "nullif(id div 3, 2) as transaction_id", "id as fact"
    )
    captured_dfs = []
    Payments(transactions, identities).per_column(
        lambda df: captured_dfs.append(df) or df.select(df.columns[0])
    )
    assert_rows_equal(
        captured_dfs[0],
        transactions.join(identities, "transaction_id", "left").select(
            *transactions.columns
        ),
    )
    plan = physical_plan(captured_dfs[0].select("*"))
    assert plan.count("Range (") + plan.count("FileScan") == passes


def test_categories_are_indexed_with_literal_maps(spark):
    rows = [(1, ["", "x"]), (2, ["a", ""]), (3, ["A", None]), (4, ["b", "b"])]
    indexed_df = with_category_indexes(
        create_small_dataframe(spark, rows, "no int, categories array<string>"),
        [["b", "", "a"], []],
    )
    assert_rows_equal(
        indexed_df.select("no", "indexes"),
        [(1, [1, 0]), (2, [2, 0]), (3, [3, None]), (4, [0, 0])],
    )
    df = spark.range(1).selectExpr("array(string(id)) as categories")
    plan = physical_plan(with_category_indexes(df, [["0"]]))
    assert "array_position" not in plan and "map_from_entries" not in plan
    assert (
        with_category_indexes(
            df.selectExpr("slice(categories, 1, 0) as categories"), []
        )
        .first()
        .indexes
        == []
    )


def test_sparse_vector_indices_are_filtered_only_when_explicit_zeros_exist(spark):
    sparse_vectors = [
        Vectors.sparse(4, [1, 3], values)
        for values in ([2.0, 5.0], [0.0, 5.0], [2.0, -0.0])
    ]
    vectors = [
        *sparse_vectors,
        Vectors.sparse(4, [], []),
        Vectors.dense(0, 2, 0, 5),
        Vectors.dense(1, 2),
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), ["no", "vector"])
    entries_df = df.withColumns(non_zero_entries("vector")).drop("vector")
    assert "array_contains" in physical_plan(entries_df)
    both_entries = [1, 3], [2.0, 5.0]
    expected = [
        both_entries,
        ([3], [5.0]),
        ([1], [2.0]),
        ([], []),
        both_entries,
        ([0, 1], [1.0, 2.0]),
    ]
    assert_rows_equal(entries_df, [(i, *entries) for i, entries in enumerate(expected)])
