"""Vocabularies for categorical columns: frequency counts, indexing, rare-category bucketing and lookups.

A vocabulary is a table of ``column_name``, ``category``, ``row_count`` and ``category_no``. Free text
can make it as large as the data, so only its head (the most frequent categories) is ever collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from riskframe.execution import stage
from riskframe.functions.columns import array_of, count_true, literal
from riskframe.operators.cleaning import fill_text
from riskframe.operators.ordered import add_row_numbers, top_n_per_group
from riskframe.operators.profile import value_counts
from riskframe.operators.skew import salted_left_join, plan_salt_counts
from riskframe.schema import CATEGORICAL_COLUMNS, KEY

# Tree models split an input into at most 128 bins; one is reserved for rare and unseen values.
MAX_BINS = 128
MAX_TREE_CATEGORIES = MAX_BINS - 1

HEAD_CATEGORIES = 512

# Dummy join key for rows found in the head. Most rows are, so a constant key would be skewed, and salting it
# would sort those rows and compute them twice. Real category keys start with "=", so this never matches one.
_UNMATCHED_JOIN_KEY = "string(hash(spark_partition_id(), categories))"


def category_counts(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``category``, counting nulls as the unknown category."""
    return value_counts(
        fill_text(df.select(*columns)), columns, "string"
    ).withColumnRenamed("value", "category")


def _by_frequency() -> list[Column]:
    return [desc("row_count"), asc("category")]


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Index each column's categories from 0 by descending frequency, then code point. Expects checkpointed counts."""
    numbered_df = add_row_numbers(
        counts, ["column_name"], _by_frequency(), "category_no"
    )
    return numbered_df.withColumn("category_no", (col("category_no") - 1).cast("int"))


def top_categories(counts: DataFrame, limit: int = MAX_TREE_CATEGORIES) -> DataFrame:
    """Return the top ``limit`` entries of each column's vocabulary, without ranking the rest."""
    top_df = top_n_per_group(
        counts, ["column_name"], _by_frequency(), limit, "category_no"
    )
    return top_df.withColumn("category_no", col("category_no") - 1)


def rare_category_report(counts: DataFrame, top_df: DataFrame) -> DataFrame:
    """Report, per column, how many categories and rows fall into the rare bucket when only ``top_df`` is retained."""
    totals_df = counts.groupBy("column_name").agg(
        F.count("*").alias("category_count"), F.sum("row_count").alias("all_rows")
    )
    top_totals_df = top_df.groupBy("column_name").agg(
        F.count("*").cast("int").alias("bucket_no"),
        F.sum("row_count").alias("kept_rows"),
        max_by("category", "category_no").alias("last_kept"),
    )
    return totals_df.join(top_totals_df, "column_name").select(
        "column_name",
        "category_count",
        (col("category_count") - col("bucket_no")).alias("folded_categories"),
        (col("all_rows") - col("kept_rows")).alias("folded_rows"),
        "bucket_no",
        "last_kept",
    )


def unseen_values(
    df: DataFrame,
    vocabulary_df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Return categories in ``df`` but not ``vocabulary_df``, with their row count, row share and first transaction id."""
    filled_df = fill_text(df.select(KEY, *columns))
    first_transaction_id = F.min(KEY).alias("first_transaction_id")
    counts = value_counts(
        filled_df, columns, "string", carry=[KEY], aggregates=[first_transaction_id]
    )
    unseen_df = counts.withColumnRenamed("value", "category").join(
        vocabulary_df, ["column_name", "category"], "left_anti"
    )
    share = col("row_count") / df.agg(F.count("*")).scalar()
    return unseen_df.select(
        "column_name",
        "category",
        "row_count",
        share.alias("row_share"),
        "first_transaction_id",
    )


def with_category_indexes(
    df: DataFrame, known_categories: Sequence[Sequence[str]]
) -> DataFrame:
    """Add ``indexes``, the position of each of a row's ``categories`` in that column's short list of known values.

    Indexes are zero-based, and an unlisted value maps to the length of the list.
    """

    def build_lookup(categories: Sequence[str]) -> Column:
        entries = [
            {"category": category, "place": categories.index(category)}
            for category in dict.fromkeys(categories)
        ]
        index_map = map_from_entries(
            literal(entries, "array<struct<category: string, place: int>>")
        )
        return struct(index_map, lit(len(categories)))

    def get_index(lookup: Column, category: Column) -> Column:
        # Entries are ordered by frequency, so most lookups finish early. Inside a lambda,
        # a map lookup is much faster than an array search.
        return when(
            category.isNotNull(),
            coalesce(try_element_at(lookup["places"], category), lookup["unlisted"]),
        )

    lookups = array(*map(build_lookup, known_categories)).cast(
        "array<struct<places: map<string, int>, unlisted: int>>"
    )
    return df.withColumn("indexes", zip_with(lookups, "categories", get_index))


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary table prepared for encoding, with each column's cardinality and most frequent categories."""

    table: DataFrame
    sizes: Mapping[str, int]
    heads: Mapping[str, Sequence[str]]

    @classmethod
    def of(
        cls,
        table: DataFrame,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
        head_size: int = HEAD_CATEGORIES,
    ) -> Vocabulary:
        """Collect each column's vocabulary size and up to ``head_size`` of its most frequent categories."""
        entry = when(col("category_no") < head_size, struct("category_no", "category"))
        summary_df = table.groupBy("column_name").agg(
            F.count("*"), sort_array(collect_list(entry))["category"]
        )
        sizes = dict.fromkeys(columns, 0)
        heads = dict.fromkeys(columns, ())
        for name, size, head in summary_df.filter(
            col("column_name").isin(*columns)
        ).collect():
            sizes[name], heads[name] = size, head
        return cls(table, sizes, heads)

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Encode ``categories``, an array with one string per column, as the array ``indexes``.

        Unseen values map to the column's vocabulary size. Values in the head are looked up inline;
        only columns with categories beyond the head require a join.
        """
        encoded_df = head_encoded_df = with_category_indexes(
            df, list(self.heads.values())
        )
        indexes = [f"indexes[{i}]" for i in range(len(self.sizes))]
        for i, (name, size) in enumerate(self.sizes.items()):
            if size > len(self.heads[name]):
                in_head = f"{indexes[i]} < {len(self.heads[name])}"
                tail_key = f"if({in_head}, null, '=' || categories[{i}])"
                salt_counts = plan_salt_counts(
                    head_encoded_df.selectExpr(f"{tail_key} as category"), "category"
                )
                tail_salt_counts = {
                    category: count
                    for category, count in salt_counts.items()
                    if category is not None
                }
                tail_df = self._tail(name).selectExpr(
                    "'=' || category as category", f"category_no as tail_{i}"
                )
                keyed_df = encoded_df.selectExpr(
                    "*", f"coalesce({tail_key}, {_UNMATCHED_JOIN_KEY}) as category"
                )
                encoded_df = salted_left_join(
                    keyed_df, tail_df, "category", tail_salt_counts
                ).drop("category")
                indexes[i] = f"if({in_head}, {indexes[i]}, coalesce(tail_{i}, {size}))"
        return encoded_df.select(*df.columns, array_of(indexes, "int").alias("indexes"))

    def _tail(self, name: str) -> DataFrame:
        """Return a column's categories beyond its head, staged so that Spark broadcasts the result only if it is small."""
        tail_df = self.table.filter(
            (col("column_name") == name) & (col("category_no") >= len(self.heads[name]))
        )
        return stage(tail_df.select("category", "category_no"))

    def unseen_count(self) -> Column:
        """Count the entries in a row's ``indexes`` that represent unseen values."""
        return count_true(
            f"indexes[{position}] = {size}"
            for position, size in enumerate(self.sizes.values())
        )

    def hot_slots(self) -> Column:
        """Map a row's ``indexes`` to active slots in the concatenated one-hot vector; unseen values set no slot."""
        sizes = list(self.sizes.values())
        blocks = enumerate(zip(sizes, accumulate(sizes, initial=0)))
        slots = (
            f"if(indexes[{i}] < {size}, indexes[{i}] + {offset}, -1)"
            for i, (size, offset) in blocks
        )
        return array_remove(array_of(slots, "int"), -1)
