"""Tests that approximate statistics stay within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskframe.execution import checkpointed
from riskframe.operators.curves import (
    curve_points,
    area_under_pr,
    area_under_roc,
    approx_curve_points,
)
from riskframe.operators.profile import approximate_cardinalities, approximate_medians
from riskframe.plans.profiling import approx_cardinality, approx_medians
from riskframe.sources.payments import read_payments


def check_medians(estimates, table):
    for column, count, median in estimates.collect():
        values = table[column].drop_null().to_numpy().astype(float)
        values = np.sort(values[~np.isnan(values)])
        assert count == len(values), column
        median_index = math.ceil(count / 2) - 1
        rank_tolerance = math.ceil(count / 1000)
        assert (
            median
            in values[
                max(median_index - rank_tolerance, 0) : median_index
                + rank_tolerance
                + 1
            ]
            if count
            else median is None
        ), column


def check_cardinalities(estimates, table):
    for column, count, approx_distinct, *_ in estimates.collect():
        values = table[column].drop_null().to_pylist()
        exact_distinct = len({value if value == value else "NaN" for value in values})
        assert count == len(values), column
        assert abs(approx_distinct - exact_distinct) <= (
            max(2, 0.05 * exact_distinct) if exact_distinct else 0
        ), column


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_training_column_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = read_payments(spark, data_dir, "train").joined().toArrow()
    medians, cardinalities = (
        checkpointed(job(spark, data_dir))
        for job in (approx_medians, approx_cardinality)
    )
    assert (medians.count(), cardinalities.count()) == (401, 434)
    assert cardinalities.filter("over_bin_limit != (approx_distinct > 128)").isEmpty()
    check_medians(medians, table)
    check_cardinalities(cardinalities, table)


def test_estimates_merge_across_many_partitions(spark):
    df = spark.range(0, 300_000, 1, 64).selectExpr(
        "id",
        "-id * id / 7 as falling",
        "if(id % 3 = 0, 0, rand(1)) as tied",
        "id % 5000 as cyclic",
    )
    check_medians(approximate_medians(df), df.toArrow())
    check_cardinalities(approximate_cardinalities(df), df.toArrow())


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    rng = np.random.default_rng(2)
    size = 40_000
    labels = (rng.random(size) < 0.05).astype("int32")
    imbalanced_labels = (rng.random(size) < 0.0005).astype("int32")
    probabilities = 1 / (1 + np.exp(-rng.normal(2 * labels - 2)))
    models = {
        "ordinary": (labels, probabilities),
        "rare fraud": (
            imbalanced_labels,
            1 / (1 + np.exp(-rng.normal(3 * imbalanced_labels - 2))),
        ),
        "crowded scores": (labels, 0.5 + probabilities * 1e-9),
        "one heavy tie": (
            labels,
            np.where(
                (probabilities > 0.2) & (probabilities < 0.93), 0.5, probabilities
            ),
        ),
        "reversed": (labels, 1 - probabilities),
        "coarse": (labels, np.floor(rng.random(size) * 1000) / 1000),
    }
    tables = [
        pa.table({"model": [name] * size, "is_fraud": y, "probability": p})
        for name, (y, p) in models.items()
    ]
    path = str(tmp_path_factory.mktemp("scores") / "scores.parquet")
    pq.write_table(pa.concat_tables(tables), path)
    return spark.read.parquet(path).repartition(8)


def compute_auc_by_model(points):
    return {
        row[0]: row[1:]
        for row in points.groupBy("model")
        .agg(F.count("*"), area_under_roc(), area_under_pr())
        .collect()
    }


def test_exact_auc_matches_mllib(scores):
    for model, (_, roc_auc, pr_auc) in compute_auc_by_model(
        curve_points(scores, ["model"])
    ).items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="is_fraud", numBins=0
        )
        model_scores = scores.filter(col("model") == model)
        assert roc_auc == pytest.approx(evaluator.evaluate(model_scores), abs=1e-12)
        assert pr_auc == pytest.approx(
            evaluator.setMetricName("areaUnderPR").evaluate(model_scores), abs=1e-12
        )


def test_approximate_auc_is_close_to_exact_auc(scores):
    exact = compute_auc_by_model(curve_points(scores, ["model"]))
    approximate = compute_auc_by_model(approx_curve_points(scores, ["model"]))
    assert approximate["coarse"] == pytest.approx(exact["coarse"], abs=1e-12)
    for model, (point_count, roc_auc, pr_auc) in approximate.items():
        assert 800 <= point_count <= 1_500, model
        assert roc_auc == pytest.approx(exact[model][1], abs=0.001), model
        assert pr_auc == pytest.approx(exact[model][2], abs=0.005), model
