"""Corpus jobs over the tables in a data directory: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length

from riskframe.llm.boosting import BoostedTrees
from riskframe.llm.decontamination import contamination_report
from riskframe.llm.documents import text_or_empty
from riskframe.llm.html_extraction import extract_main_text, fit_content_model
from riskframe.llm.jaccard_join import assign_similarity_classes
from riskframe.llm.line_dedup import remove_repeated_lines
from riskframe.llm.packing import assemble_sequences, pack_pieces
from riskframe.llm.quality_classifier import MIN_SCORE, fit_quality_model, score_quality
from riskframe.llm.quality_rules import evaluate_rules
from riskframe.llm.sentence_dedup import remove_repeated_passages
from riskframe.llm.sharding import equal_shard_weights, shard_for_key, write_shards
from riskframe.llm.token_files import read_token_documents, write_token_files
from riskframe.llm.tokenizing import default_tokenizer_file
from riskframe.sources.folders import job_folder
from riskframe.sources.tables import read_table, write_table

__all__ = [
    "extract_page_texts",
    "apply_quality_rules",
    "classify_quality",
    "dedup_lines",
    "dedup_passages",
    "link_near_duplicates",
    "find_benchmark_leaks",
    "tokenize_documents",
    "pack_documents",
    "shard_documents",
]

_FOLDS = 5


def _is_holdout() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Fit the quality classifier for a data directory, holding out one fifth of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def extract_page_texts(
    spark: SparkSession, data_dir: str, labelled_pages: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from every web page, removing menus, adverts, comments and other boilerplate.

    The model is fitted on ``labelled_pages`` (``html`` and ``main_text``), which defaults to the table of that name.
    Returns one row per page: ``page_id``, ``url``, ``text`` (empty if none was found) and ``n_chars``.
    """
    if labelled_pages is None:
        labelled_pages = read_table(spark, data_dir, "labelled_pages")
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"), fit_content_model(labelled_pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality rules with thresholds computed per language and source.

    Returns one row per document: counts of words, word characters, symbols, duplicate lines and repeated words,
    ``base_failed`` if it is too short or mostly repetition, the ``kept`` flag, and its ``outliers``.
    """
    return evaluate_rules(read_table(spark, data_dir, "documents")).drop("doc")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and score the text of every document.

    Returns one row per document: ``score`` from 0 to 1, ``predicted`` (1 if the score is at least 0.3), and
    ``held_out``, which marks documents excluded from training that can be used to evaluate the classifier.
    """
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def dedup_lines(spark: SparkSession, data_dir: str, min_lines: int = 1) -> DataFrame:
    """Deduplicate lines and runs of lines across the corpus, keeping the first occurrence.

    Returns one row per document: the remaining ``text``, the ``removed_lines`` count and the ``removed_runs``.
    """
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_lines
    )
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_runs")


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-sentence passages across the corpus, keeping the first occurrence.

    Returns one row per document: the remaining ``text``, the ``removed_chars`` count and the ``removed_passages``.
    """
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_chars", "removed_passages")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Returns one row per document: ``class_id`` (the lowest id in its cluster), ``n_links`` to other documents,
    ``n_text_links`` to other texts, ``class_size``, and ``kept``, which marks the cluster's representative.
    """
    return assign_similarity_classes(read_table(spark, data_dir, "documents")).drop(
        "doc", "first_copy_id"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a passage from a benchmark item, even with a few words changed.

    Returns one row per document: the ``contaminated`` flag, matching ``item_ids`` and ``longest_overlap`` in words.
    """
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, ordered by document id, and read the files back.

    Returns one row per document: its ``start`` offset in the stream, ``n_tokens`` and the ``ids_crc32`` checksum.
    """
    tokens_dir = job_folder(spark, output_dir, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        tokenizer_file or default_tokenizer_file(),
    )
    return read_token_documents(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens with little padding.

    Returns one row per document piece: its ``start``, ``length`` and checksum, the document's ``doc_tokens``, and
    its ``sequence_id`` and ``offset``. If ``output_dir`` is set, the padded ``sequences`` table is written there.
    """
    pieces = pack_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    if output_dir:
        write_table(assemble_sequences(pieces), output_dir, "sequences", replace=False)
    return pieces.drop("ids")


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write all documents to shards by id, so that few documents move when the shard count changes.

    Returns one row per document read back: ``size`` in bytes including a separator, ``text_crc32``, ``shard``,
    ``slot``, and ``grown_shard`` (its shard if one were added). ``law`` is ``key``: only the id determines the shard.
    """
    shards_dir = job_folder(spark, output_dir, "shards")
    return write_shards(
        read_table(spark, data_dir, "documents"),
        shards_dir,
        equal_shard_weights(shards),
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), equal_shard_weights(shards + 1)).alias(
            "grown_shard"
        ),
    )
