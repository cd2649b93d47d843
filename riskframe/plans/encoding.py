"""Jobs that encode categorical and numeric columns as model inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.execution import checkpointed, run_concurrently
from riskframe.functions.columns import numeric_columns, text_columns
from riskframe.operators.balance import SPLIT
from riskframe.operators.encoding import (
    ROW_COLUMNS,
    linear_vectors,
    build_tree_feature_arrays,
)
from riskframe.operators.vectors import (
    deviations,
    to_filled_string_array,
    count_nans,
    non_zero_entries,
    to_double_array,
    scaled_numbers,
)
from riskframe.operators.vocabulary import (
    Vocabulary,
    category_counts,
    top_categories,
    rare_category_report,
    build_vocabulary,
    unseen_values,
)
from riskframe.schema import CATEGORICAL_COLUMNS, KEY, LABEL, TIME
from riskframe.sources.folders import job_folder
from riskframe.sources.model_store import save_preparation
from riskframe.sources.payments import read_labelled, read_payments
from riskframe.sources.tables import read_table, write_two_partitions, write_table

__all__ = [
    "category_index",
    "fold_rare_categories",
    "unseen_categories",
    "index_categories",
    "one_hot",
    "assemble_vector",
    "standard_scale",
    "prepare_tree",
    "prepare_linear",
]

NOT_INPUTS = (KEY, LABEL, TIME)


def _read_categorical_columns(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    return read_payments(spark, data_dir, dataset).select(KEY, *CATEGORICAL_COLUMNS)


def _count_training_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts(_read_categorical_columns(spark, data_dir, "train"))


def category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the training categories of the 27 categorical columns by descending frequency and write ``vocabulary``.

    Indexes start at 0 in each column, and ties are broken by code point order. Null is treated as ``Unknown``;
    other strings are not normalised.
    """
    vocabulary_df = build_vocabulary(
        checkpointed(_count_training_categories(spark, data_dir))
    )
    return write_table(
        vocabulary_df, job_folder(spark, output_dir, "category_index"), "vocabulary"
    )


def fold_rare_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``kept_categories``, capped to fit the tree models' bin limit, and report rare categories per column.

    Each column keeps its 127 most frequent categories. The rest share a single bucket, ``bucket_no``, with
    values not seen in training.
    """
    counts_df = checkpointed(_count_training_categories(spark, data_dir))
    folder = job_folder(spark, output_dir, "fold_rare_categories")
    return rare_category_report(
        counts_df, write_table(top_categories(counts_df), folder, "kept_categories")
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories in the unlabelled payments that were not seen in training, with their row counts.

    The model has no signal for these, so a growing share is a reason to retrain. Matching is exact, so a spelling
    variant of a known value counts as unseen. ``first_transaction_id`` identifies an example row.
    """
    return unseen_values(
        _read_categorical_columns(spark, data_dir, "test"),
        _count_training_categories(spark, data_dir),
    )


def _index_test_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Vocabulary]:
    fit_vocabulary = partial(category_index, spark, data_dir, output_dir)
    vocabulary_df, test_df = run_concurrently(
        spark,
        [fit_vocabulary, partial(_read_categorical_columns, spark, data_dir, "test")],
    )
    vocabulary = Vocabulary.of(vocabulary_df)
    categories_df = test_df.select(
        KEY,
        to_filled_string_array(CATEGORICAL_COLUMNS, test_df.columns).alias(
            "categories"
        ),
    )
    return vocabulary.with_indexes(categories_df), vocabulary


def index_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each unlabelled payment's categories as indexes into the training vocabulary.

    ``indexes`` has one entry per categorical column. Unseen values map to an extra index equal to the column's
    vocabulary size, so no rows are dropped.
    """
    indexed_df, vocabulary = _index_test_rows(spark, data_dir, output_dir)
    return indexed_df.select(
        KEY, "indexes", vocabulary.unseen_count().alias("unseen_count")
    )


def one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each unlabelled payment's categories as the active indexes of a single sparse vector.

    The vector has one block per categorical column and one element per training category. An unseen value
    leaves its block all zeros.
    """
    indexed_df, vocabulary = _index_test_rows(spark, data_dir, output_dir)
    vector_size = lit(sum(vocabulary.sizes.values()))
    return indexed_df.select(
        KEY, vector_size.alias("vector_size"), vocabulary.hot_slots().alias("hot_slots")
    )


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled payment's numeric columns, excluding key, label and time, into a feature vector.

    Entries follow schema order and are neither imputed nor scaled. Missing values become NaN and are counted
    in ``missing_entries``.
    """
    payments_df = read_table(spark, data_dir, "train_transaction")
    assembled_df = payments_df.select(
        KEY,
        LABEL,
        to_double_array(numeric_columns(payments_df, NOT_INPUTS)).alias("features"),
    )
    return assembled_df.withColumn("missing_entries", count_nans("features"))


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training standard deviations to ``deviations`` and use them to scale the unlabelled payments.

    Numeric values are divided by the standard deviation without mean centring, which preserves zeros and keeps
    vectors sparse. Missing values stay null, and columns with zero variance in training are scaled to 0.
    """
    train_df = read_table(spark, data_dir, "train_transaction")
    stddev_df = deviations(train_df.drop(*NOT_INPUTS, *text_columns(train_df)))
    written_df = write_table(
        stddev_df, job_folder(spark, output_dir, "standard_scale"), "deviations"
    )
    stddevs = {row.column_name: row.deviation for row in sorted(written_df.collect())}
    return read_table(spark, data_dir, "test_transaction").select(
        KEY, scaled_numbers(stddevs).alias("scaled")
    )


def prepare_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write class-weighted tree model inputs to ``tree_vectors``, partitioned by split, and save ``preparation``.

    Each vector contains the retained numeric columns after imputation, the twelve engineered features, and one
    index per retained categorical column. Rare and unseen categories share a bucket. Vectors have no missing
    values and are not scaled.
    """
    folder = job_folder(spark, output_dir, "prepare_tree")
    data = read_labelled(spark, data_dir)
    write_vectors = partial(
        write_two_partitions,
        build_tree_feature_arrays(data, even_tasks=False),
        folder,
        "tree_vectors",
        SPLIT,
    )
    return run_concurrently(
        spark,
        [write_vectors, partial(save_preparation, spark, data.preparation, folder)],
    )[0]


def prepare_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write class-weighted linear model inputs to ``linear_vectors``, partitioned by split.

    Every training category is one-hot encoded, and every feature is divided by its standard deviation over the
    training rows. Vectors are stored in sparse form: ``slots`` holds the indexes of the non-zero entries and
    ``slot_values`` their values.
    """
    vectors = linear_vectors(read_labelled(spark, data_dir))
    sparse_vector_columns = {
        "vector_size": lit(vectors.size),
        **non_zero_entries("features"),
    }
    vectors_df = vectors.rows.withColumns(sparse_vector_columns).select(
        *ROW_COLUMNS, *sparse_vector_columns
    )
    return write_two_partitions(
        vectors_df,
        job_folder(spark, output_dir, "prepare_linear"),
        "linear_vectors",
        SPLIT,
    )
