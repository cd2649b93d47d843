"""Streaming jobs over served scores.

When rerun with the same ``output_dir``, a job resumes from its checkpoint without losing or duplicating rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, year
from pyspark.sql.types import StructType

from riskframe.functions.decisions import prediction_label, probability_or_zero
from riskframe.operators.summaries import score_totals
from riskframe.schema import KEY, UNKNOWN
from riskframe.sources.folders import job_folder
from riskframe.sources.tables import table_path
from riskframe.streaming.sinks import ChangeLog, KeyedTable, read_sink
from riskframe.streaming.streams import (
    TriggerConfig,
    checkpoint_folder,
    deduplicate_stream,
    read_stream,
    run_stream,
)

__all__ = ["stream_summary", "stream_latest_score", "stored_latest_scores"]

LATE_AFTER = "interval 1 hour"
COMPACT_EVERY = 200

_LATEST_SCORES = (
    "transaction_id bigint, score_id bigint, batch_id bigint, scored_at timestamp_ntz, probability double,"
    " prediction_label string"
)


def stream_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the dashboard's totals by day and product into ``daily_summary``.

    Scores are deduplicated by ``score_id``, and late arrivals update the day they were scored on.
    ``late_rows`` counts the rows logged more than an hour after scoring.
    """
    folder = job_folder(spark, output_dir, "stream_summary")
    day = col("scored_at").cast("date")
    product = coalesce("product_cd", lit(UNKNOWN))
    totals = score_totals(
        deduplicate_stream(
            read_stream(spark, data_dir, "served_scores", pace), "score_id"
        ),
        [day.alias("scored_day"), product.alias("product_cd")],
        count_if(col("logged_at") > col("scored_at") + expr(LATE_AFTER)).alias(
            "late_rows"
        ),
    )
    # A group's row count increases monotonically, so it serves as the version column for upserts.
    month = 100 * year("scored_day") + F.month("scored_day")
    table = KeyedTable(
        table_path(folder, "daily_summary"),
        ["scored_day", "product_cd"],
        ["total_rows"],
        month,
    )
    checkpoint = checkpoint_folder(folder, "stream_summary")
    writer = totals.writeStream.outputMode("update").foreachBatch(
        partial(table.upsert, checkpoint=checkpoint)
    )
    run_stream(spark, writer, checkpoint, pace)
    return read_sink(spark, table.path, totals.schema)


def _latest_scores_changelog(folder: str) -> ChangeLog:
    return ChangeLog(
        table_path(folder, "latest_scores"),
        [KEY],
        ["scored_at", "score_id"],
        COMPACT_EVERY,
    )


def stream_latest_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each payment's latest score and label into ``latest_scores``. The table is the job's only state.

    Scores are ordered by ``scored_at``, with ties broken by ``score_id``, so a late-arriving older score never
    overwrites a newer one. Micro-batches are appended and periodically compacted, so read the table
    with ``stored_latest_scores``.
    """
    folder = job_folder(spark, output_dir, "stream_latest_score")
    scores = read_stream(spark, data_dir, "served_scores", pace).select(
        *(KEY, "score_id", "batch_id", "scored_at"),
        probability_or_zero().alias("probability"),
        prediction_label().alias("prediction_label"),
    )
    writer = scores.writeStream.foreachBatch(_latest_scores_changelog(folder).upsert)
    run_stream(spark, writer, checkpoint_folder(folder, "stream_latest_score"), pace)
    return stored_latest_scores(spark, folder)


def stored_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each payment's latest score from the output directory of ``stream_latest_score``."""
    return _latest_scores_changelog(data_dir).read(
        spark, StructType.fromDDL(_LATEST_SCORES)
    )
