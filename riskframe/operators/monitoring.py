"""Model score monitoring: calibration, precision and recall under alert budgets, and daily drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from riskframe.functions.decisions import PROBABILITY_BINS, probability_bin
from riskframe.operators.curves import curve_points, filter_evaluable_rows
from riskframe.schema import LABEL

ALERT_BUDGETS_PCT = (1, 2, 5, 10, 20)

# Each day is compared with this many preceding days. By convention, a PSI above 0.2 indicates significant drift.
BASELINE_DAYS = 7
DRIFT_LIMIT = 0.2
# Pseudocount added to every bin, so that an empty bin does not make the PSI infinite.
_SMOOTHING_ROWS = 0.5


def calibration_table(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean predicted probability, observed fraud rate and Brier score per model and 0.1-wide bin."""
    return (
        filter_evaluable_rows(scores)
        .groupBy(*keys, probability_bin().alias("probability_bin"))
        .agg(
            count("*").alias("row_count"),
            count_if(col(LABEL) == 1).alias("fraud_rows"),
            avg("probability").alias("mean_probability"),
            avg(LABEL).alias("fraud_rate"),
            avg((col("probability") - col(LABEL)) ** 2).alias("brier_score"),
        )
    )


def alert_budgets(
    scores: DataFrame,
    keys: Sequence[str],
    budgets_pct: Sequence[int] = ALERT_BUDGETS_PCT,
) -> DataFrame:
    """Find each model's lowest ``threshold`` within each alert budget, with its fraud precision and recall."""
    alerts = col("running_fraud") + col("running_legit")

    def build_budget_metrics(budget_pct: int) -> Column:
        within_budget = 100 * alerts <= budget_pct * (
            col("total_fraud") + col("total_legit")
        )
        return struct(
            lit(budget_pct).alias("budget_pct"),
            F.min(when(within_budget, col("probability"))).alias("threshold"),
            F.max(when(within_budget, alerts).otherwise(0)).alias("alerts"),
            F.max(when(within_budget, col("running_fraud")).otherwise(0)).alias(
                "caught_fraud"
            ),
        )

    budgets = array(*map(build_budget_metrics, budgets_pct)).alias("budgets")
    per_model = (
        curve_points(scores, keys)
        .groupBy(*keys)
        .agg(budgets, F.sum("fraud").alias("fraud_rows"))
    )
    return per_model.select(*keys, inline("budgets"), "fraud_rows").withColumns(
        {
            "fraud_precision": try_divide("caught_fraud", "alerts"),
            "fraud_recall": try_divide("caught_fraud", "fraud_rows"),
        }
    )


def daily_drift(scores: DataFrame, time_column: str = "scored_at") -> DataFrame:
    """Compute the population ``stability_index`` (PSI) of each day's probabilities against the preceding week.

    Rows are aggregated once by day and probability bin, so the windows run only over those counts.
    """
    binned = scores.filter(col("probability").isNotNull()).select(
        col(time_column).cast("date").alias("scored_day"),
        probability_bin().alias("bin"),
    )
    histogram = array(
        *(count_if(col("bin") == i) for i in range(PROBABILITY_BINS))
    ).alias("histogram")
    baseline_window = (
        Window.partitionBy("bin")
        .orderBy(unix_date("scored_day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    counts = (
        binned.groupBy("scored_day")
        .agg(histogram)
        .select("scored_day", posexplode("histogram").alias("bin", "today"))
        .withColumn("baseline", zeroifnull(F.sum("today").over(baseline_window)))
    )

    def share(count_column: str) -> Column:
        smoothed = col(count_column) + _SMOOTHING_ROWS
        return smoothed / F.sum(smoothed).over(Window.partitionBy("scored_day"))

    terms = counts.withColumn(
        "term",
        (share("today") - share("baseline")) * log(share("today") / share("baseline")),
    )
    psi = when(F.sum("baseline") > 0, F.sum("term"))
    return terms.groupBy("scored_day").agg(
        F.sum("today").alias("scored_rows"),
        F.sum("baseline").alias("baseline_rows"),
        psi.alias("stability_index"),
        (psi > DRIFT_LIMIT).alias("has_drifted"),
    )
