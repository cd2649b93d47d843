"""Helpers for building document keys and joining per-document results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from riskframe.llm.groups import disable_broadcast

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return the key that identifies and orders a document. It is never null, so it is a safe join key for any id."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("variant")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the ``doc`` key and ``text``, avoiding name collisions with other columns."""
    return documents.select(document_key().alias("doc"), text_or_empty().alias("text"))


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a schema string."""
    return df.select(name).schema[0].dataType.simpleString()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with existing columns, regardless of their case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def annotate_documents(
    documents: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns using ``annotations_df``, which must have at most one row per ``doc``.

    ``build_columns`` receives the document's annotation row as a struct, or null if there is none.
    """
    key_col = unique_column_name(documents, "doc")
    annotation_col = unique_column_name(documents, "facts")
    packed = annotations_df.select(
        col("doc").alias(key_col),
        struct(*annotations_df.drop("doc").columns).alias(annotation_col),
    )
    joined = documents.withColumn(key_col, document_key()).join(
        disable_broadcast(packed), key_col, "left"
    )
    return joined.withColumns(dict(build_columns(col(annotation_col)))).drop(
        key_col, annotation_col
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose document key appears in the ``doc`` column of ``excluded``."""
    key_col = unique_column_name(documents, "doc")
    excluded_keys = disable_broadcast(excluded.select(col("doc").alias(key_col)))
    return (
        documents.withColumn(key_col, document_key())
        .join(excluded_keys, key_col, "left_anti")
        .drop(key_col)
    )


def select_distinct_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row per document in ``selected``, whose ``doc`` must be unique. Duplicates are pruned before the shuffle."""
    key_col = unique_column_name(documents, "doc")
    row_number_col = unique_column_name(documents, "copy_no")
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(col(key_col)["variant"])
    )
    deduplicated = (
        documents.withColumn(key_col, document_key())
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.join(
        disable_broadcast(selected.select(col("doc").alias(key_col))), key_col
    ).drop(key_col, row_number_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Otherwise Spark may recompute it per array element."""
    return transform(array(value), func)[0]
