"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from riskframe.llm.decontamination import decontaminate
from riskframe.llm.documents import WHITESPACE_CHARS
from riskframe.llm.jaccard_join import drop_near_duplicates
from riskframe.llm.jobs import quality_model
from riskframe.llm.line_dedup import remove_repeated_lines
from riskframe.llm.packing import pack_pieces
from riskframe.llm.quality_classifier import filter_by_quality
from riskframe.llm.tokenizing import default_tokenizer_file
from riskframe.llm.workspace import materialize, workspace
from riskframe.sources.tables import read_table


def filter_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and recompute ``n_chars``. Drop documents that become blank."""
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_unchanged = col("removed_lines") == 0
    deduped_df = remove_repeated_lines(nested_df, min_lines=1).filter(
        is_unchanged | col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest document id per cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its token ``ids`` and sequence position."""
    return pack_pieces(docs, default_tokenizer_file())


STAGES = [
    ("quality_classifier", filter_quality_documents),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediate results as Parquet.

    Null and empty texts are classified like any other; those that pass are treated as duplicates of each
    other, as are repeated rows. Extra columns are preserved until packing, and empty input gives empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
