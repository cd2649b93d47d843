"""Jobs that compute dashboard metrics and extracts from served scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskframe.functions.decisions import (
    is_flagged,
    prediction,
    prediction_label,
    round_probability,
)
from riskframe.operators.monitoring import daily_drift
from riskframe.operators.ordered import top_n_per_group
from riskframe.operators.summaries import (
    amount_probability_grid,
    band_totals,
    label_counts,
    score_totals,
)
from riskframe.schema import AMOUNT, KEY
from riskframe.sources.exports import export_csv
from riskframe.sources.folders import job_folder
from riskframe.sources.tables import read_table

__all__ = [
    "batch_summary",
    "label_distribution",
    "risk_bands",
    "amount_score_grid",
    "score_drift",
    "flagged_rows",
    "top_risk",
    "export_scored_rows",
]

TOP_RISK_ROWS = 100


def _read_served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_scores")


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, flagged count, flagged percentage and mean amount for each scored batch.

    Redelivered scores are not deduplicated. A row is flagged if its probability exceeds 0.5, and the mean
    ignores null and NaN amounts.
    """
    return score_totals(_read_served_scores(spark, data_dir), ["batch_id"])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by batch and predicted label.

    Returns one row per observed batch and label, with its share of the batch and its rank by row count.
    Rows with a null probability are labelled legitimate.
    """
    return label_counts(_read_served_scores(spark, data_dir), ["batch_id"])


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by batch and risk band (low, medium or high).

    Medium starts at a probability of 0.25 and high at 0.75. A null probability is treated as 0.
    """
    return band_totals(_read_served_scores(spark, data_dir), ["batch_id"])


def amount_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of amount and fraud probability, so scores can be plotted at any data volume.

    Bin widths are 100 for amount and 0.1 for probability. Rows with a missing amount have a null
    ``amount_bin``.
    """
    return amount_probability_grid(_read_served_scores(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift against the previous seven days to detect a broken feed before labels arrive.

    Returns one row per UTC day with at least one non-null probability. ``stability_index`` is the population
    stability index (PSI) over ten equal-width bins, and ``has_drifted`` is true if it exceeds 0.2. Both are
    null if there is no baseline.
    """
    return daily_drift(_read_served_scores(spark, data_dir))


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored rows predicted as fraud.

    This is the analysts' review queue: every logged row with a probability above 0.5, with values unchanged.
    """
    flagged_df = _read_served_scores(spark, data_dir).filter(is_flagged())
    return flagged_df.select(
        "score_id", "batch_id", KEY, "scored_at", AMOUNT, "product_cd", "probability"
    )


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk scores per batch, after deduplicating redelivered scores.

    Rows with a null probability are excluded. Ties are broken by transaction ID, then by score ID.
    """
    output_columns = ("score_id", KEY, AMOUNT, "probability")
    scores_df = (
        _read_served_scores(spark, data_dir)
        .filter(col("probability").isNotNull())
        .select("batch_id", *output_columns)
        .distinct()
    )
    top_risk_df = top_n_per_group(
        scores_df,
        ["batch_id"],
        [desc("probability"), KEY, "score_id"],
        TOP_RISK_ROWS,
        "risk_rank",
    )
    return top_risk_df.select("batch_id", "risk_rank", *output_columns)


def export_scored_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert raw probabilities to client-facing predictions and export them to ``scored_rows.csv``.

    Probabilities are rounded to four decimal places, but predictions use the unrounded value. A null
    probability is treated as 0.
    """
    predictions_df = _read_served_scores(spark, data_dir).select(
        "score_id",
        "batch_id",
        KEY,
        round_probability().alias("fraud_probability"),
        prediction().alias("prediction"),
        prediction_label().alias("prediction_label"),
    )
    export_csv(
        predictions_df,
        job_folder(spark, output_dir, "export_scored_rows"),
        "scored_rows",
    )
    return predictions_df
