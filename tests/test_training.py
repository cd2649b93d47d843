"""Tests for the classifiers against NumPy reference calculations and holdout metrics."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.functions.features import FEATURES
from riskframe.operators.classifiers import (
    boosted_trees,
    decision_tree,
    loss_curve,
    with_probability,
)
from riskframe.plans import training
from riskframe.plans.cleaning_sql import TRAIN_HOLDOUT_SPLIT_SQL
from riskframe.plans.common_sql import SPLIT_NAME, TRAIN_JOINED
from riskframe.plans.encoding_sql import PREPARE_LINEAR_SQL, PREPARE_TREE_SQL
from tests.support import assert_rows_equal, run_sql, write_tables


def compute_pairwise_auc(scores) -> float:
    fraud_scores, legit_scores = (
        scores.probability[scores.is_fraud == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(fraud_scores[:, None] - legit_scores[None, :]).mean() + 1) / 2


def compute_log_loss(scores, weights=None) -> float:
    true_class_probability = np.where(
        scores.is_fraud == 1, scores.probability, 1 - scores.probability
    )
    return np.average(-np.log(true_class_probability), weights=weights)


def holdout_scores(job, spark, data_dir):
    """Run a job and return its scores, asserting each holdout row has a valid probability and matching prediction."""
    scores = job(spark, data_dir).toPandas()
    holdout_rows = run_sql(
        f"SELECT transaction_id, is_fraud FROM {TRAIN_JOINED} WHERE {SPLIT_NAME} = 'holdout'",
        data_dir,
    )
    assert_rows_equal(holdout_rows, list(zip(scores.transaction_id, scores.is_fraud)))
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    return scores


@pytest.mark.parametrize(
    ("job", "least_area"),
    [("score_logistic", 0.65), ("score_forest", 0.75), ("score_gbt", 0.65)],
)
def test_holdout_auc_exceeds_minimum_on_sample_dataset(
    spark, sample_dir, job, least_area
):
    assert (
        compute_pairwise_auc(holdout_scores(getattr(training, job), spark, sample_dir))
        > least_area
    )


@pytest.mark.parametrize(
    ("job", "least_area"),
    [("score_logistic", 0.8), ("score_forest", 0.85), ("score_gbt", 0.8)],
)
def test_holdout_auc_exceeds_minimum_on_large_dataset(
    spark, large_dir, job, least_area
):
    assert (
        compute_pairwise_auc(holdout_scores(getattr(training, job), spark, large_dir))
        > least_area
    )


def test_decision_tree_balanced_accuracy_exceeds_minimum_on_large_dataset(
    spark, large_dir
):
    scores = holdout_scores(training.score_tree, spark, large_dir)
    assert (scores.prediction == scores.is_fraud).groupby(
        scores.is_fraud
    ).mean().mean() > 0.65
    assert compute_pairwise_auc(scores) > 0.5


def test_logistic_coefficients_minimise_regularised_loss(spark, sample_dir):
    train = (
        run_sql(PREPARE_LINEAR_SQL, sample_dir)
        .to_pandas()
        .query("split_name == 'train'")
    )
    features = np.zeros((len(train), 1 + train.vector_size.iloc[0]))
    for feature_row, indices, values in zip(features, train.slots, train.slot_values):
        feature_row[0], feature_row[1 + indices] = 1, values
    labels = train.is_fraud.to_numpy()
    weights = (train.class_weight / train.class_weight.sum()).to_numpy()
    variances = weights @ (features - weights @ features) ** 2

    def compute_objective(coefficients):
        margins = features @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + 0.005 * variances @ coefficients**2
        )

    optimum = np.zeros(features.shape[1])
    for _ in range(15):
        probs = 1 / (1 + np.exp(-features @ optimum))
        gradient = (
            features.T @ (weights * (probs - labels)) + 0.01 * variances * optimum
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.diag(
            0.01 * variances + 1e-12
        )
        optimum -= np.linalg.solve(hessian, gradient)

    result_pdf = (
        training.logistic_coefficients(spark, sample_dir)
        .toPandas()
        .sort_values("slot_no")
    )
    assert list(result_pdf.slot_no) == list(range(-1, features.shape[1] - 1))
    assert list(result_pdf.input_name[:2]) == ["(intercept)", "transaction_amt"]
    assert "product_cd=W" in set(result_pdf.input_name)
    assert (result_pdf.coefficient[~features.any(axis=0)] == 0).all()
    assert result_pdf.objective.unique() == pytest.approx(
        [compute_objective(result_pdf.coefficient.to_numpy())], abs=1e-9
    )
    assert result_pdf.objective.iloc[0] == pytest.approx(
        compute_objective(optimum), abs=1e-4
    )


def test_leaf_probability_equals_weighted_fraud_rate(sample_vectors):
    scores = with_probability(
        decision_tree().fit(sample_vectors.training), sample_vectors.training
    ).toPandas()
    assert 2 < scores.probability.nunique() <= 1_024
    for probability, leaf_rows in scores.groupby("probability"):
        assert probability == pytest.approx(
            np.average(leaf_rows.is_fraud, weights=leaf_rows.class_weight)
        )


def test_loss_curve_point_matches_model_with_same_iteration_count(sample_vectors):
    curve = loss_curve(
        boosted_trees(iterations=4).fit(sample_vectors.training), sample_vectors
    ).collect()
    two_tree_model = boosted_trees(iterations=2).fit(sample_vectors.training)
    train, holdout = (
        with_probability(two_tree_model, df).toPandas()
        for df in (sample_vectors.training, sample_vectors.holdout)
    )
    expected = (
        2,
        len(train),
        len(holdout),
        compute_log_loss(train, train.class_weight),
        compute_log_loss(holdout),
    )
    assert curve[1][:5] == pytest.approx(expected)


def test_training_loss_decreases_and_best_iteration_is_flagged(spark, tiny_dir):
    curve = training.boosting_loss_curve(spark, tiny_dir).toPandas()
    assert list(curve.round_no) == list(range(1, 101))
    assert 0 <= curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
    assert list(curve.index[curve.is_best]) == [curve.holdout_loss.idxmin()]


def test_importances_cover_all_features_and_sum_to_one(spark, tiny_dir):
    vectors = np.stack(
        run_sql(PREPARE_TREE_SQL, tiny_dir)
        .to_pandas()
        .query("split_name == 'train'")
        .features
    )
    result_pdf = (
        training.forest_feature_importance(spark, tiny_dir)
        .toPandas()
        .sort_values("slot_no")
    )
    is_constant = (vectors == vectors[0]).all(axis=0)
    assert list(result_pdf.slot_no) == list(range(vectors.shape[1]))
    assert tuple(result_pdf.input_name[result_pdf.kind == "engineered"]) == FEATURES
    assert not {"transaction_id", "transaction_dt", "is_fraud"} & set(
        result_pdf.input_name
    )
    assert is_constant.any() and not result_pdf.importance[is_constant].any()
    assert result_pdf.importance.sum() == pytest.approx(1)
    ranked_pdf = result_pdf.sort_values(
        ["importance", "slot_no"], ascending=[False, True]
    )
    assert list(ranked_pdf.importance_rank) == list(range(1, len(result_pdf) + 1))


def test_forest_is_independent_of_row_order_and_holdout_labels(
    spark, awkward_dir, tmp_path
):
    split_pdf = run_sql(TRAIN_HOLDOUT_SPLIT_SQL, awkward_dir).to_pandas()
    holdout_ids = set(split_pdf.transaction_id[split_pdf.split_name == "holdout"])
    table_names = ("train_transaction", "train_identity")
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    for rows in tables.values():
        random.Random(4).shuffle(rows)
    for row in tables["train_transaction"]:
        row["is_fraud"] ^= row["transaction_id"] in holdout_ids
    folders = (awkward_dir, write_tables(tmp_path, **tables))
    assert_rows_equal(
        *(training.score_forest(spark, folder).drop("is_fraud") for folder in folders)
    )


def test_fit_succeeds_on_small_dataset_without_fraud(spark, tmp_path):
    payments = [
        {"transaction_id": i, "is_fraud": 0, "transaction_amt": 1.0 + i, "m1": str(i)}
        for i in range(12)
    ]
    data_dir = write_tables(tmp_path, train_transaction=payments)
    assert {
        row.probability for row in training.score_forest(spark, data_dir).collect()
    } == {0.0}
    assert all(
        math.isfinite(row.coefficient)
        for row in training.logistic_coefficients(spark, data_dir).collect()
    )


def test_fit_without_training_rows_raises_clear_error(spark, empty_dir):
    with pytest.raises(ValueError, match="no training rows"):
        training.score_tree(spark, empty_dir)
