"""Per-column drift between the inputs a model is served and the data it was trained on."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from riskframe.execution import checkpointed, run_concurrently, stage
from riskframe.functions.columns import NUMERIC_TYPES, literal
from riskframe.operators.identity import Payments
from riskframe.operators.ordered import running_totals, assign_quantile_blocks
from riskframe.operators.profile import value_counts
from riskframe.operators.serving import InputLayout
from riskframe.operators.vocabulary import category_counts

NUMBER_BINS = 10
# Lower bound on bin proportions, so that an empty bin does not make the PSI infinite.
MIN_SHARE = 0.0001

_SCALES = "map<string, struct<low: double, high: double, cuts: array<double>>>"


def _baseline_number_counts(
    baseline: Payments, columns: Collection[str]
) -> tuple[DataFrame, Column]:
    """Return the baseline value counts and an expression looking up the range and exact deciles by ``column_name``."""
    raw_counts = baseline.per_column(
        lambda df: value_counts(df, [c for c in df.columns if c in columns], "double")
    )
    counts = checkpointed(raw_counts.filter("not isnan(value)"))
    totals = running_totals(
        assign_quantile_blocks(counts, "value"),
        ["column_name"],
        ["value"],
        ["row_count"],
    )
    decile_rank = f"(k * total_row_count + {NUMBER_BINS - 1}) div {NUMBER_BINS}"
    contains_rank = (
        f"{decile_rank} between running_row_count - row_count + 1 and running_row_count"
    )
    decile = expr(
        f"if(exists(sequence(1, {NUMBER_BINS - 1}), k -> {contains_rank}), value, null)"
    )
    scale = struct(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        collect_list(decile).alias("cuts"),
    )
    scales = {
        name: row.asDict()
        for name, row in totals.groupBy("column_name").agg(scale).collect()
    }
    return counts, literal(scales, _SCALES)[col("column_name")]


def _baseline_text_counts(baseline: Payments, columns: Collection[str]) -> DataFrame:
    counts = baseline.per_column(
        lambda df: category_counts(df, [c for c in df.columns if c in columns])
    )
    return checkpointed(
        counts.selectExpr("column_name", "category as bin", "row_count")
    )


def _assign_bins(df: DataFrame, scale: Column) -> DataFrame:
    """Add ``bin``, the number of cut points below the value, and an ``outside`` flag for the baseline range."""
    with_scale = df.withColumn("scale", scale)
    bin_sql = "string(size(filter(scale.cuts, cut -> cut < value))) as bin"
    return with_scale.selectExpr(
        *df.columns, bin_sql, "value not between scale.low and scale.high as outside"
    )


def _psi_term(served: Column, baseline: Column) -> Column:
    actual, expected = (greatest(share, lit(MIN_SHARE)) for share in (served, baseline))
    return (actual - expected) * log(actual / expected)


def input_drift(
    aligned: DataFrame, layout: InputLayout, baseline: Payments, period: str
) -> DataFrame:
    """Compute the population stability index (PSI) per ``period`` and ``column_name``.

    Returns ``record_count``, ``outside_records`` and ``psi``. Inputs with no baseline values of the matching type
    are omitted. Only the deciles are collected to the driver; category cardinality can be as high as the row count,
    so category counts are compared with a join.
    """
    spark = aligned.sparkSession
    types = baseline.types
    numeric = [
        name for name in layout.number_defaults if types.get(name) in NUMERIC_TYPES
    ]
    textual = [name for name in layout.categorical if types.get(name) == "string"]
    jobs = [
        partial(_baseline_number_counts, baseline, numeric),
        partial(_baseline_text_counts, baseline, textual),
    ]
    (number_counts, scale), text_counts, records = run_concurrently(
        spark, [*jobs, partial(stage, aligned)]
    )

    def unpivot(
        array_column: str, names: Collection[str], selected: Collection[str]
    ) -> DataFrame:
        name = literal(list(names), "array<string>")[col("pos")].alias("column_name")
        long_df = records.select(period, posexplode(array_column)).select(
            period, name, col("col").alias("value")
        )
        return long_df.filter(col("column_name").isin(selected))

    expected = (
        _assign_bins(number_counts, scale)
        .groupBy("column_name", "bin")
        .agg(F.sum("row_count").alias("row_count"))
    )
    expected = expected.unionByName(text_counts)
    column_totals = dict(expected.groupBy("column_name").sum("row_count").collect())
    column_total = literal(column_totals, "map<string, bigint>")[col("column_name")]
    baseline_shares = expected.select(
        "column_name", "bin", (col("row_count") / column_total).alias("share")
    )

    served_text = unpivot("categories", layout.categorical, textual).selectExpr(
        "*", "value as bin", "false as outside"
    )
    served_numeric = _assign_bins(
        unpivot("numbers", layout.number_defaults, numeric), scale
    )
    is_unseen_category = col("share").isNull() & col("column_name").isin(textual)
    bin_counts = (
        served_numeric.drop("value")
        .union(served_text.drop("value"))
        .groupBy(period, "column_name", "bin")
        .agg(count("*").alias("records"), count_if("outside").alias("odd"))
        .join(baseline_shares, ["column_name", "bin"], "left")
        .withColumn(
            "odd", when(is_unseen_category, col("records")).otherwise(col("odd"))
        )
        .groupBy(period, "column_name", when(~is_unseen_category, col("bin")), "share")
        .agg(F.sum("records").alias("records"), F.sum("odd").alias("odd"))
        .join(records.groupBy(period).agg(count("*").alias("record_count")), period)
    )
    # Start from the PSI of a period in which every bin is empty, then correct it for the bins that have records.
    empty_bin_term = _psi_term(lit(0.0), col("share"))
    correction = (
        _psi_term(col("records") / col("record_count"), col("share")) - empty_bin_term
    )
    return (
        bin_counts.groupBy(period, "column_name", "record_count")
        .agg(
            F.sum("odd").alias("outside_records"),
            F.sum(correction).alias("corrections"),
        )
        .join(
            baseline_shares.groupBy("column_name").agg(
                F.sum(empty_bin_term).alias("start")
            ),
            "column_name",
        )
        .selectExpr(
            "* except (start, corrections)", "greatest(start + corrections, 0D) as psi"
        )
    )
