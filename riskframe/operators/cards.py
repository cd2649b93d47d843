"""Card-level features: a payment's amount relative to its card's baseline, and recent transaction velocity.

The data can be heavily skewed towards one card, so no step shuffles all of a card's payments to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, when, zeroifnull

from riskframe.functions.features import SECONDS_PER_DAY, SECONDS_PER_HOUR
from riskframe.functions.numbers import nan_to_null
from riskframe.operators.ordered import lower_medians
from riskframe.operators.skew import SaltCounts, salted_left_join
from riskframe.schema import AMOUNT, KEY, TIME

CARD = "card1"


def card_baselines(history: DataFrame) -> DataFrame:
    """Compute the amount count (``history_rows``) and exact median (``baseline_amount``) per positive card code."""
    amounts = history.select(CARD, nan_to_null(AMOUNT).alias("value"))
    valid_amounts = amounts.filter((col(CARD) > 0) & col("value").isNotNull())
    counts = valid_amounts.groupBy(CARD, "value").agg(count("*").alias("row_count"))
    return lower_medians(counts, [CARD], cuts_from=valid_amounts).toDF(
        CARD, "history_rows", "baseline_amount"
    )


def compare_with_baselines(
    payments: DataFrame, baselines: DataFrame, salt_counts: SaltCounts
) -> DataFrame:
    """Compute each payment's ``amount_ratio`` to its card's baseline; null unless the baseline is positive."""
    baseline = col("baseline_amount")
    return salted_left_join(
        payments.select(KEY, CARD, AMOUNT), baselines, CARD, salt_counts
    ).select(
        KEY,
        CARD,
        zeroifnull("history_rows").alias("history_rows"),
        baseline,
        when(baseline > 0, nan_to_null(AMOUNT) / baseline).alias("amount_ratio"),
    )


def recent_activity(payments: DataFrame) -> DataFrame:
    """Count payments in the trailing hour and day for each card and timestamp, including the current second.

    Each window partition covers one day and the previous day. Even for a skewed card, a partition
    therefore has at most one row per second of those two days.
    """
    events = (
        payments.filter((col(CARD) > 0) & col(TIME).isNotNull())
        .select(KEY, CARD, TIME)
        .distinct()
    )
    per_second = events.groupBy(CARD, TIME).agg(
        F.min(KEY).alias("first_transaction_id"), count("*").alias("payments")
    )
    event_day = floor(col(TIME) / SECONDS_PER_DAY)
    window = Window.partitionBy(CARD, "day").orderBy(col(TIME).cast("bigint"))

    def running_total(seconds_ago: int) -> Column:
        return zeroifnull(
            F.sum("payments").over(
                window.rangeBetween(Window.unboundedPreceding, -seconds_ago)
            )
        )

    # Subtracting running totals takes one pass, whereas a sliding frame would be recomputed for every row.
    lookbacks = {
        "payments_last_hour": SECONDS_PER_HOUR,
        "payments_last_day": SECONDS_PER_DAY,
    }
    return (
        per_second.withColumn("day", explode(array(event_day, event_day + 1)))
        .withColumns(
            {
                name: running_total(0) - running_total(seconds)
                for name, seconds in lookbacks.items()
            }
        )
        .filter(col("day") == event_day)
        .drop("day")
    )
