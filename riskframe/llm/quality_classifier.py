"""Document quality scoring with boosted trees trained on text statistics.

The model is fitted on a bounded sample of labelled documents. Scoring needs no shuffle: the model is only a few
kilobytes and is shipped to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from riskframe.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from riskframe.llm.groups import bounded_sample
from riskframe.llm.text_statistics import STATISTICS, statistics_matrix
from riskframe.workers import map_batches, ship_package

MIN_SCORE = 0.3


def _compute_batch_statistics(batch: pa.RecordBatch) -> Iterator[dict]:
    yield {
        "draw": batch["draw"],
        "label": batch["label"],
        "statistics": list(statistics_matrix(batch["text"])),
    }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit a model that predicts ``quality`` (0 or 1) from text alone, joining ``labels`` on ``doc_id``.

    At most ``max_training_rows`` labels are sampled by a hash of the id, which bounds the data broadcast and
    collected. Labels are ignored if they are null, are not 0 or 1, or have a null or unmatched id. Duplicate
    labels count once, and conflicting labels are both used. With no labels, every document scores 0.5.
    """
    valid_labels = labels.filter("doc_id is not null and quality in (0, 1)").selectExpr(
        "doc_id", "int(quality) as label"
    )
    sampled_labels = bounded_sample(
        valid_labels.distinct(), max_training_rows, ["doc_id", "label"]
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    hashed_examples = examples.select(
        xxhash64("doc_id", "label", "text").alias("draw"), "label", "text"
    )
    features = map_batches(
        hashed_examples,
        _compute_batch_statistics,
        "draw bigint, label int, statistics array<double>",
    )
    train_table = features.orderBy("draw").limit(max_training_rows).toArrow()
    feature_matrix = np.asarray(
        train_table["statistics"].combine_chunks().flatten()
    ).reshape(-1, len(STATISTICS))
    return fit_boosted_trees(feature_matrix, train_table["label"].to_numpy(), settings)


def _score(documents: DataFrame, model: BoostedTrees) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics_matrix(texts)))

    ship_package(documents.sparkSession)
    return arrow_udf(score, "double")("text")


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability that a row's text is of good quality.

    Identical texts get identical scores. Null, empty and blank texts are all scored as a text with no words.
    Every row is scored, including duplicates; other columns and empty tables follow the package conventions.
    """
    return documents.withColumn("score", _score(documents, model))


def filter_by_quality(
    documents: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``min_score``, preserving all columns."""
    return documents.filter(_score(documents, model) >= min_score)
