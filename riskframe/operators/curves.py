"""ROC and precision-recall curves and their areas, for many models at once.

Inputs have ``is_fraud``, ``probability`` and the key columns that identify each model. Rows are
pre-aggregated to counts per probability before the shuffle, and running totals are computed in
blocks, so a model can have any number of rows and distinct probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_union,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
    try_divide,
    when,
)

from riskframe.execution import checkpointed, stage
from riskframe.functions.columns import numeric_columns
from riskframe.operators.identity import Payments
from riskframe.operators.ordered import (
    quantile_boundaries,
    running_totals,
    assign_quantile_blocks,
)
from riskframe.operators.profile import value_counts
from riskframe.schema import KEY, LABEL

# Approximate curves are binned at quantiles of all scores and, to cover the minority class, of the fraud scores.
# Each boundary value gets its own bin, as does each interval between boundaries, giving about 1,000 bins.
_ROW_QUANTILES = 450
_FRAUD_QUANTILES = 250
_SEARCH_STEPS = (512, 256, 128, 64, 32, 16, 8, 4, 2, 1)
# Curves stay exact up to this approximate count of distinct scores, ten standard errors above 1,000.
_MAX_UNTHINNED_SCORES = 1_300
_ESTIMATE_ERROR = 0.03


def filter_evaluable_rows(scores: DataFrame) -> DataFrame:
    """Return the rows with a non-null label and probability."""
    return scores.filter(col(LABEL).isNotNull() & col("probability").isNotNull())


def class_counts(scores: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count the ``fraud`` and ``legit`` rows per key."""
    is_fraud = col(LABEL) == 1
    return scores.groupBy(*keys).agg(
        count_if(is_fraud).alias("fraud"), count_if(~is_fraud).alias("legit")
    )


def curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one curve point per model and distinct probability.

    ``fraud``, ``legit`` and ``points`` are the counts at exactly that probability, ``running_*`` the
    cumulative counts at or above it, and ``total_*`` the totals for the model.
    """
    valid_scores = filter_evaluable_rows(scores)
    counts = class_counts(valid_scores, [*keys, "probability"]).withColumn(
        "points", lit(1)
    )
    blocks = assign_quantile_blocks(
        counts, "probability", cuts_from=valid_scores, descending=True
    )
    return running_totals(
        blocks, keys, [desc("probability")], ["fraud", "legit", "points"]
    )


def approx_curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate :func:`curve_points` by grouping adjacent probabilities into about 1,000 bins.

    One pass estimates the bin boundaries and a second counts the rows per bin; the scores are never sorted.
    """
    valid_scores = filter_evaluable_rows(scores)
    probability = col("probability")
    fraud_boundaries = quantile_boundaries(
        when(col(LABEL) == 1, probability), _FRAUD_QUANTILES
    )
    boundaries = array_union(
        quantile_boundaries(probability, _ROW_QUANTILES),
        coalesce(fraud_boundaries, array()),
    )
    needs_binning = (
        approx_count_distinct(probability, _ESTIMATE_ERROR) > _MAX_UNTHINNED_SCORES
    )
    # Staging gives the boundaries a known size, so Spark broadcasts them if they are small and shuffles otherwise.
    model_boundaries = stage(
        valid_scores.groupBy(*keys).agg(
            when(needs_binning, sort_array(boundaries)).alias("cuts")
        )
    )

    # Binary search for the number of boundaries at or below each probability.
    binned = valid_scores.join(model_boundaries, list(keys), "left").withColumn(
        "passed", lit(0)
    )
    for step in _SEARCH_STEPS:
        step_sql = f"if(get(cuts, passed + {step - 1}) <= probability, passed + {step}, passed)"
        binned = binned.withColumn("passed", expr(step_sql))
    score_bin = expr(
        "if(cuts is null, probability, 2 * passed - int(get(cuts, passed - 1) <=> probability)) as level"
    )
    return running_totals(
        class_counts(binned, [*keys, score_bin]),
        keys,
        [desc("level")],
        ["fraud", "legit"],
    )


def _precision() -> Column:
    return col("running_fraud") / (col("running_fraud") + col("running_legit"))


def curve_table(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format the output of :func:`curve_points` as numbered thresholds with their counts and rates."""
    return points.select(
        *keys,
        col("running_points").alias("point_no"),
        col("probability").alias("threshold"),
        col("running_fraud").alias("tp"),
        col("running_legit").alias("fp"),
        try_divide("running_fraud", "total_fraud").alias("recall_score"),
        try_divide("running_legit", "total_legit").alias("false_positive_rate"),
        _precision().alias("precision_score"),
    )


def area_under_roc() -> Column:
    """Aggregate a model's curve points into ROC AUC by the trapezoidal rule; null if either class is missing."""
    concordant_pairs = F.sum(col("legit") * (col("running_fraud") - col("fraud") / 2))
    return try_divide(concordant_pairs, F.sum("fraud").cast("double") * F.sum("legit"))


def area_under_pr() -> Column:
    """Aggregate a model's curve points into precision-recall AUC by the trapezoidal rule.

    The curve starts at recall 0 with the first point's precision. The result is null if either class is missing.
    """
    prev_tp = col("running_fraud") - col("fraud")
    prev_fp = col("running_legit") - col("legit")
    prev_precision = coalesce(try_divide(prev_tp, prev_tp + prev_fp), _precision())
    area = try_divide(
        F.sum(col("fraud") * (prev_precision + _precision()) / 2), F.sum("fraud")
    )
    return when(F.sum("legit") > 0, area)


def roc_auc_by_column(payments: Payments) -> DataFrame:
    """Compute ``value_count``, ``fraud_rows`` and the exact univariate ``roc_auc`` of each numeric column."""
    fraud_count = count_if(col(LABEL) == 1).alias("fraud")

    def count_values(df: DataFrame) -> DataFrame:
        return value_counts(
            df, numeric_columns(df, (KEY, LABEL)), "double", [LABEL], [fraud_count]
        )

    counts = checkpointed(payments.per_column(count_values, shared=[LABEL]))
    valid_counts = counts.filter("not isnan(value)").selectExpr(
        "*", "row_count - fraud as legit"
    )
    blocks = assign_quantile_blocks(valid_counts, "value", descending=True)
    return (
        running_totals(blocks, ["column_name"], [desc("value")], ["fraud"])
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("value_count"),
            F.sum("fraud").alias("fraud_rows"),
            area_under_roc().alias("roc_auc"),
        )
    )
