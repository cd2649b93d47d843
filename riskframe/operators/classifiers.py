"""The four class-weighted classifiers, with helpers for scoring and inspecting fitted models."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskframe.execution import run_concurrently
from riskframe.operators.balance import WEIGHT, ClassSizes
from riskframe.operators.encoding import LinearVectors, Vectors
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.preparation import Preparation
from riskframe.operators.vocabulary import MAX_BINS
from riskframe.schema import LABEL

SEED = 42

# Replaces the infinite intercept of a single-class fit; the loss at this margin is below double precision.
_SATURATION_MARGIN = 40.0

_COLUMN_PARAMS = {"labelCol": LABEL, "weightCol": WEIGHT}
_TREE_PARAMS = {**_COLUMN_PARAMS, "maxBins": MAX_BINS, "seed": SEED}


def logistic_regression(
    class_sizes: ClassSizes, reg_param: float = 0.01, iterations: int = 100
) -> LogisticRegression:
    """Create a logistic regression with an L2 penalty on coefficients scaled by population standard deviation."""
    # MLlib standardises by the unbiased weighted variance; this factor converts it to the population variance.
    squared_weights = sum(
        count * weight**2
        for count, weight in zip(
            (class_sizes.legit, class_sizes.fraud), class_sizes.weights
        )
    )
    variance_correction = 1 - squared_weights / max(class_sizes.total, 1) ** 2
    return LogisticRegression(
        regParam=reg_param * variance_correction, maxIter=iterations, **_COLUMN_PARAMS
    )


def decision_tree(max_depth: int = 10) -> DecisionTreeClassifier:
    """Create a decision tree classifier using Gini impurity."""
    return DecisionTreeClassifier(maxDepth=max_depth, **_TREE_PARAMS)


def random_forest(
    num_trees: int = 100,
    max_depth: int = 10,
    min_leaf_rows: int = 1,
    subsample_pct: int = 100,
) -> RandomForestClassifier:
    """Create a random forest using Gini impurity. Node IDs are cached to avoid traversing every tree at each level."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        subsamplingRate=subsample_pct / 100,
        cacheNodeIds=True,
        **_TREE_PARAMS,
    )


def boosted_trees(
    iterations: int = 100, max_depth: int = 5, step_size: float = 0.1
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier with logistic loss and no early stopping."""
    return GBTClassifier(
        maxIter=iterations, maxDepth=max_depth, stepSize=step_size, **_TREE_PARAMS
    )


def with_probability(model: Model, df: DataFrame) -> DataFrame:
    """Replace the ``features`` vector with the predicted fraud ``probability``."""
    passthrough_columns = [name for name in df.columns if name != "features"]
    return model.transform(df).select(
        *passthrough_columns,
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def coefficient_table(
    model: LogisticRegressionModel, vectors: LinearVectors
) -> DataFrame:
    """Return each feature's name and coefficient, the intercept as slot -1, and the final objective value."""
    spark = vectors.rows.sparkSession
    objective = model.summary.objectiveHistory[-1]
    intercept = (
        math.copysign(_SATURATION_MARGIN, model.intercept)
        if math.isinf(model.intercept)
        else model.intercept
    )
    values = enumerate([intercept, *model.coefficients.toArray().tolist()], start=-1)
    names = create_small_dataframe(
        spark, [(-1, "(intercept)")], vectors.slot_names.schema
    ).union(vectors.slot_names)
    coefficients = create_small_dataframe(
        spark, values, "slot_no int, coefficient double"
    )
    return names.join(coefficients, "slot_no").withColumn("objective", lit(objective))


def importance_rows(
    model: RandomForestClassificationModel, preparation: Preparation
) -> list[tuple]:
    """Return the index, name, kind, importance and rank of each feature, in descending order of importance."""
    importances = model.featureImportances.toArray().tolist()
    ranked = sorted(
        preparation.inputs, key=lambda feature: -importances[feature.input_no]
    )
    return [
        (*feature, importances[feature.input_no], rank)
        for rank, feature in enumerate(ranked, 1)
    ]


def loss_curve(model: GBTClassificationModel, vectors: Vectors) -> DataFrame:
    """Compute weighted training and unweighted hold-out log loss per iteration, and flag the best iteration."""

    def compute_log_losses(df: DataFrame) -> list[float]:
        # MLlib's boosting loss is twice the negative log likelihood.
        return [loss / 2 for loss in model.evaluateEachIteration(df)]

    holdout = vectors.holdout.withColumn(WEIGHT, lit(1.0))
    train_losses, holdout_losses, holdout_size = run_concurrently(
        holdout.sparkSession,
        [
            partial(compute_log_losses, vectors.training),
            partial(compute_log_losses, holdout),
            holdout.count,
        ],
    )
    if not holdout_size:
        holdout_losses = [None] * len(train_losses)
    best_index = holdout_losses.index(min(holdout_losses)) if holdout_size else 0
    return create_small_dataframe(
        holdout.sparkSession,
        [
            (
                index + 1,
                vectors.class_sizes.total,
                holdout_size,
                *losses,
                index == best_index,
            )
            for index, losses in enumerate(zip(train_losses, holdout_losses))
        ],
        "round_no int, train_rows bigint, holdout_rows bigint, train_loss double, holdout_loss double, is_best boolean",
    )
