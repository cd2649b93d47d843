"""Tests that join optimizations and skew handling return the same rows as a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from riskframe.cli import JOBS
from riskframe.execution import stage
from riskframe.operators import identity
from riskframe.operators.cards import recent_activity
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.identity import Payments
from riskframe.operators.profile import repeated_keys, value_counts
from riskframe.operators.skew import salted_left_join, plan_salt_counts
from riskframe.operators.vocabulary import Vocabulary, category_counts, build_vocabulary
from riskframe.plans import cleaning, cleaning_sql, ingestion, ingestion_sql
from riskframe.sources.payments import read_labelled
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    settings,
    get_reference_sql,
    write_tables,
)

IDENTITY_KEYS = {
    "unique": "id * 2",
    "repeated": "id div 3",
    "crowded": "if(id % 3 = 0, 8, nullif(id div 2, 5))",
}


def make_payments(spark, identity_keys: str) -> Payments:
    transactions = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 4, nullif(id, 1)) as transaction_id", "id % 7 as wide"
    )
    identities = spark.range(4_500).selectExpr(
        f"{IDENTITY_KEYS[identity_keys]} as transaction_id", "id % 5 as fact"
    )
    return Payments(transactions, identities)


def count_values(df):
    return value_counts(df, df.columns, "bigint", count_nulls=True)


@pytest.mark.parametrize("identity_keys", IDENTITY_KEYS)
def test_rows_and_column_summaries_match_plain_left_join(spark, identity_keys):
    payments = make_payments(spark, identity_keys)
    expected = payments.transactions.join(payments.identities, "transaction_id", "left")
    assert_rows_equal(payments.joined(), expected)
    assert_rows_equal(payments.per_column(count_values), count_values(expected))


@pytest.mark.parametrize("identity_keys", IDENTITY_KEYS)
def test_column_summaries_shuffle_only_transactions_with_duplicate_join_keys(
    spark, monkeypatch, identity_keys
):
    staged_plans = []
    monkeypatch.setattr(
        identity,
        "stage",
        lambda df: staged_plans.append(physical_plan(df)) or stage(df),
    )
    with settings(spark, NO_BROADCASTS):
        plan = physical_plan(
            make_payments(spark, identity_keys).per_column(
                lambda df: df.select(df.columns[-1])
            )
        )
    transaction_plan, identity_plan = plan.split("SortMergeJoin")
    assert (
        "wide" in transaction_plan
        and "Exchange" not in transaction_plan
        and "wide" not in identity_plan
    )
    assert len(staged_plans) == (identity_keys != "unique")
    assert all(
        plan.count("filter_bits") >= plan.count("AS wide") > 0 for plan in staged_plans
    )


def test_preparation_joins_wide_columns_once(spark, tiny_dir):
    with settings(spark, NO_BROADCASTS):
        assert (
            physical_plan(read_labelled(spark, tiny_dir).aligned()).count("Join") == 1
        )


@pytest.mark.parametrize(
    "copies", ["id % 3 = 0", "id < 20000"], ids=["scattered", "in one split"]
)
def test_skewed_keys_on_either_side_are_spread_across_partitions(spark, copies):
    transactions, identities = (
        spark.range(0, 60_000, 1, 3).selectExpr(
            f"if({copies}, {key}, id) as transaction_id"
        )
        for key in (50_000, 50_002)
    )
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        counts_by_partition = (
            Payments(transactions, identities)
            .joined()
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [row["count"] for row in counts_by_partition.collect()]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 20_000


def test_salts_all_skewed_keys_regardless_of_key_count(spark):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400"}
    ):
        salt_counts = plan_salt_counts(
            spark.range(1_200 * 1_001).selectExpr("id % 1200 as key"), "key"
        )
    assert salt_counts == dict.fromkeys(range(1_200), 2)


def test_salted_join_matches_plain_join_for_arbitrary_salt_counts(spark):
    left = spark.range(0, 60, 1, 4).selectExpr(
        "nullif(string(id % 6), '5') as key", "id % 2 as own"
    )
    right = spark.range(0, 12, 1, 3).selectExpr(
        "nullif(string(id % 4), '3') as key", "id as other"
    )
    joined = salted_left_join(
        left,
        right,
        "key",
        {"0": 3, "1": 9, "4": 2, None: 4},
        {"1": 2, "2": 30, None: 2},
    )
    assert_rows_equal(joined, left.join(right, "key", "left"))


def test_reports_duplicate_keys_including_null(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a"), (1, "a"), (1, ""), (2, "a"), (None, "a"), (None, None)],
        "key int, a string",
    )
    assert_rows_equal(repeated_keys(df, "key"), [(1, 3, 2, 1), (None, 2, 2, 0)])


def test_rolling_counts_for_high_volume_card(spark):
    payments = spark.range(400_000).selectExpr(
        "id as transaction_id", "7 as card1", "int(id div 2) as transaction_dt"
    )
    has_expected_counts = "payments_last_hour = 2 * least(transaction_dt + 1, 3600)"
    has_expected_counts += (
        " and payments_last_day = 2 * least(transaction_dt + 1, 86400)"
    )
    assert (
        recent_activity(payments)
        .filter(has_expected_counts)
        .agg(F.sum("payments"))
        .first()[0]
        == 400_000
    )


@pytest.mark.parametrize("head_size", [0, 2, 100])
def test_category_indexes_are_independent_of_vocabulary_head_size(spark, head_size):
    training = create_small_dataframe(
        spark, [(text, "x") for text in "aaaabbbccde"], "long string, short string"
    )
    vocabulary_df = build_vocabulary(category_counts(training, training.columns))
    vocabulary = Vocabulary.of(vocabulary_df, training.columns, head_size)
    rows = [
        (1, ["a", "x"]),
        (2, ["c", "a"]),
        (2, ["c", "a"]),
        (3, ["e", "x"]),
        (4, ["A", "x"]),
    ]
    indexed = vocabulary.with_indexes(
        create_small_dataframe(
            spark, rows, "transaction_id bigint, categories array<string>"
        )
    )
    assert_rows_equal(
        indexed.select(col("transaction_id"), "indexes", vocabulary.hot_slots()),
        [
            (1, [0, 0], [0, 5]),
            (2, [2, 1], [2]),
            (2, [2, 1], [2]),
            (3, [4, 0], [4, 5]),
            (4, [5, 0], [5]),
        ],
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with skewed join keys and high-cardinality email domains.

    A third of the payments are duplicates of one transaction, and most identity rows belong to another.
    """

    def make_payment_rows(keys: range) -> list[dict]:
        rows = [
            {
                "transaction_id": key,
                "is_fraud": key % 2,
                "transaction_amt": key / 4,
                "card1": max(key, 700),
            }
            | {"p_emaildomain": f"m{key}.test"}
            for key in keys
        ]
        return rows + [rows[-1]] * 1_100

    def make_identity_rows(keys: range) -> list[dict]:
        transaction_ids = [*keys[::3], keys[-1], keys[-1], *[keys[5]] * 1_500]
        return [
            {"transaction_id": key, "id_01": float(i), "id_31": f"b{i % 9}"}
            for i, key in enumerate(transaction_ids)
        ]

    train_keys = range(2_200)
    test_keys = range(600, 2_800)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        train_transaction=make_payment_rows(train_keys),
        train_identity=make_identity_rows(train_keys),
        test_transaction=make_payment_rows(test_keys),
        test_identity=make_identity_rows(test_keys),
    )


@pytest.mark.parametrize(
    "name", ["merge_identity", "prepare_tree", "one_hot", "card_spending_baseline"]
)
def test_jobs_match_reference_sql_with_salted_joins(spark, crowded_dir, name):
    with settings(spark, NO_BROADCASTS):
        assert_matches_sql(
            JOBS[name](spark, crowded_dir), get_reference_sql(name), crowded_dir
        )


def test_materialized_join_can_replace_raw_tables(spark, awkward_dir, tmp_path):
    ingestion.merge_identity(spark, awkward_dir, str(tmp_path))
    for job, sql in (
        (cleaning.prepare_training_data, cleaning_sql.PREPARE_TRAINING_DATA_SQL),
        (ingestion.sample_template_export, ingestion_sql.SAMPLE_TEMPLATE_EXPORT_SQL),
    ):
        assert_matches_sql(job(spark, str(tmp_path)), sql, awkward_dir)
