"""Profiling jobs for the payment tables: column statistics, duplicates and fraud rates."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat

from riskframe.execution import run_concurrently, repartition_small_input
from riskframe.functions.columns import NUMERIC_TYPES, numeric_columns
from riskframe.functions.features import EMAIL_CARD_FEATURES, SOURCES, TIME_FEATURES
from riskframe.operators.balance import balance_by_value
from riskframe.operators.cleaning import MAX_NULL_SHARE, add_features, fill_text
from riskframe.operators.correlation import pairwise_correlations
from riskframe.operators.curves import roc_auc_by_column
from riskframe.operators.frames import union_named_tables
from riskframe.operators.profile import (
    approximate_cardinalities,
    approximate_medians,
    column_stats,
    null_counts,
    rank_by_nulls,
    repeated_keys,
    table_shape,
    text_profile,
)
from riskframe.operators.vectors import to_double_array
from riskframe.operators.vocabulary import MAX_BINS
from riskframe.schema import CATEGORICAL_COLUMNS, DATASETS, KEY, LABEL, RAW_TABLES
from riskframe.sources.payments import read_payments
from riskframe.sources.tables import read_table

__all__ = [
    "profile_dataset",
    "profile_text_columns",
    "duplicate_report",
    "missing_report",
    "approx_cardinality",
    "approx_medians",
    "train_test_shift",
    "fraud_rate_by_category",
    "fraud_rate_by_feature",
    "column_signal",
    "column_correlations",
]

DISCRETE_FEATURES = (*TIME_FEATURES, "high_amount", *EMAIL_CARD_FEATURES)


def _read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in RAW_TABLES]
    )


def _union_table_reports(
    raw_tables: list[DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = run_concurrently(
        raw_tables[0].sparkSession,
        [partial(build_report, table) for table in raw_tables],
    )
    return union_named_tables(dict(zip(RAW_TABLES, reports)), "table_name")


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape, duplicates, nulls and summary statistics for every column of the four raw tables.

    Intended as an initial check on new data. Returns one row per table and column. NaN and empty strings do
    not count as null, and the mean and standard deviation ignore both null and NaN. ``duplicate_rows`` is
    the row count minus the distinct row count.
    """
    tables = _read_raw_tables(spark, data_dir)
    profile = _union_table_reports(tables, column_stats).join(
        _union_table_reports(tables, partial(table_shape, key=KEY)), "table_name"
    )
    return profile.select(
        *(
            "table_name",
            "column_name",
            "column_no",
            "kind",
            "row_count",
            "column_count",
            "duplicate_rows",
        ),
        *(
            "null_count",
            "null_pct",
            "mean_value",
            "stddev_value",
            "min_value",
            "max_value",
        ),
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-null, distinct and empty counts, value range and maximum length for each raw string column.

    Values are not trimmed or case-folded, so whitespace and spelling variants count as distinct. Ordering
    and length are based on code points.
    """
    return _union_table_reports(_read_raw_tables(spark, data_dir), text_profile)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each raw table, distinguishing exact duplicates from conflicting rows.

    Returns one row per table and duplicate key. Exact duplicates are harmless redeliveries;
    ``distinct_rows`` above 1 means the source has conflicting records for the key.
    """
    return _union_table_reports(
        _read_raw_tables(spark, data_dir), partial(repeated_keys, key=KEY)
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the joined training data by null rate.

    This shows which columns cleaning will drop. A payment without an identity counts as null in every
    identity column. Percentages are rounded to two decimals, and ties are broken by column order.
    """
    payments = read_payments(spark, data_dir, "train")
    return rank_by_nulls(payments.per_column(null_counts), list(payments.types))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training column's cardinality to find constant columns and those over the tree bin limit.

    ``value_count`` is exact and includes NaN. The estimate has a standard error under 1%.
    """
    estimates = read_payments(spark, data_dir, "train").per_column(
        approximate_cardinalities
    )
    return estimates.withColumn("over_bin_limit", col("approx_distinct") > MAX_BINS)


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputation, avoiding the value-count shuffle that exact medians require.

    Each median is an observed value with a rank error of at most 0.1%, or null if the column has no numeric
    values.
    """
    return read_payments(spark, data_dir, "train").per_column(
        partial(approximate_medians, exclude=(KEY, LABEL))
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test null rates, means and standard deviations to detect drift that affects cleaning.

    Returns one row per joined column, excluding the key and label. ``drop_differs`` flags columns that exceed
    the null threshold in only one of the two datasets.
    """

    def compute_dataset_stats(dataset: str) -> DataFrame:
        stats = read_payments(spark, data_dir, dataset).per_column(column_stats)
        return stats.filter(~col("column_name").isin(KEY, LABEL)).select(
            "column_name",
            col("null_share").alias(f"{dataset}_null_share"),
            col("mean_value").alias(f"{dataset}_mean"),
            col("stddev_value").alias(f"{dataset}_stddev"),
        )

    train_stats, test_stats = run_concurrently(
        spark, [partial(compute_dataset_stats, dataset) for dataset in DATASETS]
    )
    drop_differs = (col("train_null_share") > MAX_NULL_SHARE) != (
        col("test_null_share") > MAX_NULL_SHARE
    )
    return train_stats.join(test_stats, "column_name", "full").select(
        *(
            "column_name",
            "train_null_share",
            "test_null_share",
            drop_differs.alias("drop_differs"),
        ),
        *("train_mean", "test_mean", "train_stddev", "test_stddev"),
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and share of total fraud for each value of the categorical model inputs.

    Returns one row per column and category, including rare categories. Nulls are grouped under ``Unknown``.
    """
    categories_df = fill_text(
        read_payments(spark, data_dir, "train").select(LABEL, *CATEGORICAL_COLUMNS)
    )
    return (
        balance_by_value(categories_df, CATEGORICAL_COLUMNS, "string")
        .withColumnRenamed("value", "category")
        .drop("lift")
    )


def fraud_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and lift per flag and time feature value to check how well they separate fraud.

    Null is treated as a separate value. A ``lift`` of 2 means twice the overall fraud rate.
    """
    features_df = add_features(
        fill_text(
            read_table(spark, data_dir, "train_transaction").select(LABEL, *SOURCES)
        )
    )
    class_balance = balance_by_value(features_df, DISCRETE_FEATURES, "int").drop(
        "share_of_fraud"
    )
    return class_balance.withColumnsRenamed(
        {"column_name": "feature", "value": "feature_value"}
    )


def column_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate ROC AUC per numeric training column to find uninformative columns and label leakage.

    Returns one row per joined column with at least one numeric value. ``roc_auc`` uses the column's values
    as scores, ignoring null and NaN. ``separation`` ranges from 0 (no signal) to 1 (perfect separation in
    either direction). Both metrics are null unless the column has values for both classes.
    """
    auc_df = roc_auc_by_column(read_payments(spark, data_dir, "train"))
    return auc_df.withColumn("separation", F.abs(2 * col("roc_auc") - 1))


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric training columns to find redundant inputs.

    Values are not imputed: each pair uses its own ``shared_rows``, where neither value is null or NaN. The
    correlation is null if either column is constant over those rows. Magnitudes below 1e-9 are reported as 0.
    """
    payments = read_payments(spark, data_dir, "train")
    transaction_columns = numeric_columns(payments.transactions, exclude=(KEY, LABEL))
    identity_columns = [
        name
        for name in payments.identity_columns
        if payments.types[name] in NUMERIC_TYPES
    ]
    joined_df = payments.joined(
        lambda transactions: repartition_small_input(
            transactions.select(
                KEY, to_double_array(transaction_columns).alias("numbers")
            )
        )
    )
    return pairwise_correlations(
        joined_df.select(
            concat("numbers", to_double_array(identity_columns)).alias("numbers")
        ),
        transaction_columns + identity_columns,
    )
