"""Jobs that clean, split and weight raw labelled payments, as individual steps and as an end-to-end pipeline."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.execution import run_concurrently, repartition_small_input
from riskframe.functions.columns import numeric_columns, text_columns
from riskframe.functions.features import FEATURES
from riskframe.operators.balance import (
    SPLIT,
    TRAIN_SHARE,
    WEIGHT,
    ClassSizes,
    split_balance,
    training_rows,
    with_class_weights,
    with_split,
)
from riskframe.operators.cleaning import (
    MAX_NULL_SHARE,
    fill_numbers,
    fill_text,
    fit_medians,
    count_missing_numbers,
    count_missing_texts,
    find_sparse_columns,
    compute_medians_and_modes,
)
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.preparation import TrainingRules
from riskframe.operators.profile import null_counts
from riskframe.schema import AMOUNT, KEY, LABEL, TIME, UNKNOWN
from riskframe.sources.folders import job_folder
from riskframe.sources.model_store import save_preparation
from riskframe.sources.payments import read_labelled, read_payments
from riskframe.sources.tables import read_table, write_two_partitions, write_table

__all__ = [
    "drop_sparse_columns",
    "fill_unknown",
    "fit_fill_values",
    "train_holdout_split",
    "impute_median_train_only",
    "class_balance",
    "class_weights",
    "prepare_training_data",
]

log = logging.getLogger(__name__)


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_null_share: float = MAX_NULL_SHARE,
) -> DataFrame:
    """Drop sparse columns from the joined training data, write ``train_dense`` and return a per-column report.

    A column is dropped if its null fraction is strictly greater than ``max_null_share``. NaN does not count as
    null. ``kept_no`` is the column's 1-based position in the output table.
    """
    payments = read_payments(spark, data_dir, "train")
    null_shares = dict(
        payments.per_column(null_counts).select("column_name", "null_share").collect()
    )
    dense_df = payments.joined(repartition_small_input).drop(
        *find_sparse_columns(null_shares, max_null_share)
    )
    write_table(
        dense_df, job_folder(spark, output_dir, "drop_sparse_columns"), "train_dense"
    )
    positions = {name: position for position, name in enumerate(dense_df.columns, 1)}
    rows = [
        (name, share, name in positions, positions.get(name))
        for name, share in null_shares.items()
    ]
    return create_small_dataframe(
        spark, rows, "column_name string, null_share double, kept boolean, kept_no int"
    )


def fill_unknown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill null strings in the joined training data, write ``train_filled`` and return a subset of its columns.

    Missingness is a fraud signal, so nulls become their own category, ``Unknown``. Empty strings and numeric
    columns are unchanged. ``filled_cells`` is the number of values filled in each row.
    """
    joined_df = read_payments(spark, data_dir, "train").joined(repartition_small_input)
    filled_df = fill_text(
        joined_df.withColumn(
            "filled_cells", count_missing_texts(text_columns(joined_df))
        )
    )
    return write_table(
        filled_df, job_folder(spark, output_dir, "fill_unknown"), "train_filled"
    ).select(
        KEY,
        "product_cd",
        "card2",
        "card6",
        "p_emaildomain",
        "m4",
        "id_15",
        "device_info",
        "filled_cells",
    )


def fit_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write serving defaults to ``fill_values``: each training column's exact median (numeric) or mode (string).

    The key and label are excluded. An even number of values uses the lower median, and mode ties resolve to
    the smallest string. A column with no values has neither a median nor a mode.
    """
    fill_values_df = compute_medians_and_modes(
        read_payments(spark, data_dir, "train"), exclude=(KEY, LABEL)
    )
    return write_table(
        fill_values_df, job_folder(spark, output_dir, "fit_fill_values"), "fill_values"
    )


def train_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled payments 80/20 into train and holdout, and write ``train_split`` partitioned by split.

    The split depends only on a hash of the transaction ID, so duplicates land in the same split and the
    result is reproducible on any cluster.
    """
    split_df = with_split(
        repartition_small_input(read_table(spark, data_dir, "train_transaction"))
    )
    folder = job_folder(spark, output_dir, "train_holdout_split")
    return write_two_partitions(split_df, folder, "train_split", SPLIT).select(
        KEY, LABEL, SPLIT
    )


def impute_median_train_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values in both splits with training medians; write ``train_imputed`` and ``medians``.

    Medians exclude holdout rows to prevent data leakage. Both null and NaN count as missing, columns with no
    training values are filled with 0, and data types are preserved. ``imputed_cells`` is the number of values
    imputed in each row.
    """
    folder = job_folder(spark, output_dir, "impute_median_train_only")
    split_df = with_split(read_table(spark, data_dir, "train_transaction"))
    medians = fit_medians(
        training_rows(split_df), numeric_columns(split_df, exclude=(KEY, LABEL))
    )
    median_rows = [
        (name, float(median), str(median)) for name, median in medians.items()
    ]
    medians_df = create_small_dataframe(
        spark,
        median_rows,
        "column_name string, median_value double, median_text string",
    ).coalesce(1)
    imputed_df = fill_numbers(
        repartition_small_input(split_df).withColumn(
            "imputed_cells", count_missing_numbers(medians)
        ),
        medians,
    )
    written_df, _ = run_concurrently(
        spark,
        [
            partial(write_table, imputed_df, folder, "train_imputed"),
            partial(write_table, medians_df, folder, "medians"),
        ],
    )
    return written_df.select(
        KEY,
        SPLIT,
        TIME,
        AMOUNT,
        "card1",
        "card2",
        "dist1",
        "d4",
        "d9",
        "v339",
        "imputed_cells",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the fraud rate of the joined data for the train split, the holdout split and overall.

    Always returns three rows. The split is not stratified, so use this to compare the class distributions.
    """
    return split_balance(
        with_split(read_payments(spark, data_dir, "train").select(KEY, LABEL))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a class weight per training payment, so the fraud and legitimate classes have equal total weight.

    With N training rows, each row in a class of n rows has weight N / (2n). If a class is absent, all weights
    are 1. The identity table is not joined.
    """
    train_df = training_rows(
        with_split(read_table(spark, data_dir, "train_transaction").select(KEY, LABEL))
    )
    return with_class_weights(train_df, ClassSizes.count(train_df)).select(
        KEY, LABEL, WEIGHT
    )


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_null_share: float = MAX_NULL_SHARE,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Join, clean, split, impute, derive features and add class weights, fitting on training rows only.

    Writes ``prepared`` (partitioned by split), ``preparation`` (medians and dropped columns) and
    ``prepared_balance`` (row count and fraud rate per split). Returns the features and selected source columns.
    A dropped source column is returned as 0 or ``Unknown``, the default used when deriving features.
    """
    folder = job_folder(spark, output_dir, "prepare_training_data")
    data = read_labelled(spark, data_dir, TrainingRules.of(max_null_share, train_share))
    weighted_df = data.weighted(
        data.preparation.clean(data.payments.joined(repartition_small_input))
    )
    write_prepared = partial(
        write_two_partitions, weighted_df, folder, "prepared", SPLIT
    )
    prepared_df, _ = run_concurrently(
        spark,
        [write_prepared, partial(save_preparation, spark, data.preparation, folder)],
    )
    for row in write_table(
        split_balance(prepared_df), folder, "prepared_balance"
    ).collect():
        log.info(
            "Prepared %s: %d rows, fraud rate %s",
            row.split_name,
            row.total_rows,
            row.fraud_rate,
        )
    defaults = {
        AMOUNT: 0.0,
        "dist1": 0.0,
        "dist2": 0.0,
        "d6": 0.0,
        "device_type": UNKNOWN,
    }
    source_columns = (
        lit(default).alias(name) if name in data.preparation.dropped else name
        for name, default in defaults.items()
    )
    return prepared_df.select(KEY, SPLIT, LABEL, *source_columns, *FEATURES, WEIGHT)
