"""Paired comparison of two models on the same payments, with the standard error of their ROC AUC difference.

The standard error follows DeLong, DeLong and Clarke-Pearson (1988). It uses each case's *placement value*, the
fraction of the opposite class it is ranked correctly against. Deriving this from the ROC curve avoids a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from riskframe.execution import stage
from riskframe.functions.decisions import prediction
from riskframe.operators.curves import curve_points, filter_evaluable_rows
from riskframe.operators.skew import lookup_join
from riskframe.schema import KEY, LABEL

_PAIR_KEYS = ["run_id", "model_a", "model_b"]


def _join_paired_scores(scores: DataFrame) -> DataFrame:
    """Return one row per run, model pair and labelled payment scored by both, with each model's highest score."""
    return (
        filter_evaluable_rows(scores)
        .groupBy("run_id", KEY, LABEL, "model_name")
        .agg((F.max("probability") + 0.0).alias("score"))
        .groupBy("run_id", KEY, LABEL)
        .agg(sort_array(collect_list(struct("model_name", "score"))).alias("models"))
        .selectExpr("run_id", LABEL, "models", "posexplode(models) as (place, a)")
        .selectExpr(
            "run_id", LABEL, "a", "explode(slice(models, place + 2, size(models))) as b"
        )
        .selectExpr(
            "run_id",
            LABEL,
            *(f"{x}.model_name as model_{x}" for x in "ab"),
            "a.score as a",
            "b.score as b",
        )
    )


def _with_placements(paired_scores: DataFrame, side: str) -> DataFrame:
    placements = curve_points(
        paired_scores.withColumnRenamed(side, "probability"), _PAIR_KEYS
    ).selectExpr(
        *_PAIR_KEYS,
        f"probability as {side}",
        "try_divide(total_legit - running_legit + legit / 2, total_legit) as of_fraud",
        "try_divide(running_fraud - fraud / 2, total_fraud) as of_legit",
    )
    joined = lookup_join(paired_scores, placements, [*_PAIR_KEYS, side])
    return joined.selectExpr(
        *paired_scores.columns,
        f"if({LABEL} = 1, of_fraud, of_legit) as placement_{side}",
    )


def compare_model_pairs(scores: DataFrame) -> DataFrame:
    """Compute shared and discordant case counts, both ROC AUCs and ``difference_error`` per run and model pair."""
    placements = _with_placements(
        stage(_with_placements(stage(_join_paired_scores(scores)), "a")), "b"
    )
    is_fraud = col(LABEL) == 1
    is_correct = {side: prediction(side) == col(LABEL) for side in "ab"}

    def variance_of_mean(in_class: Column) -> Column:
        placement_diff = when(in_class, col("placement_a") - col("placement_b"))
        return try_divide(var_samp(placement_diff), count_if(in_class))

    return placements.groupBy(*_PAIR_KEYS).agg(
        count_if(is_fraud).alias("fraud_cases"),
        count_if(~is_fraud).alias("legit_cases"),
        count_if(is_correct["a"] & ~is_correct["b"]).alias("only_a_right"),
        count_if(is_correct["b"] & ~is_correct["a"]).alias("only_b_right"),
        *(
            avg(when(is_fraud, col(f"placement_{side}"))).alias(f"roc_auc_{side}")
            for side in "ab"
        ),
        sqrt(variance_of_mean(is_fraud) + variance_of_mean(~is_fraud)).alias(
            "difference_error"
        ),
    )
