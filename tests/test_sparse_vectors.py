"""Tests that sparse training vectors produce the same models as dense vectors. Payments are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql.functions import col

from riskframe.operators.classifiers import (
    boosted_trees,
    loss_curve,
    random_forest,
    with_probability,
)
from riskframe.operators.encoding import repartition_by_content, tree_vectors
from riskframe.sources.payments import read_labelled
from tests.support import assert_rows_equal, physical_plan, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    rng = random.Random(3)
    payments = [
        {
            "transaction_id": i,
            "is_fraud": i % 2,
            "transaction_amt": 1.0 + i,
            "product_cd": rng.choice("WCH"),
        }
        | {
            f"v{column}": rng.choice([0.0] * 8 + [-0.0, -1.0, 1.0 + i % 2])
            for column in range(1, 41)
        }
        for i in range(150)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("zeros"), train_transaction=payments
    )
    return read_labelled(spark, data_dir)


@pytest.fixture(scope="module")
def vectors(data):
    return tree_vectors(data)


@pytest.fixture(scope="module")
def dense(vectors):
    dense_df = vectors.rows.withColumn(
        "features", array_to_vector(vector_to_array(col("features")))
    )
    return replace(
        vectors,
        rows=dense_df.withMetadata(
            "features", vectors.rows.schema["features"].metadata
        ),
    )


def test_only_training_vectors_are_sparse(vectors):
    assert {type(row.features) for row in vectors.training.collect()} == {SparseVector}
    assert {type(row.features) for row in vectors.holdout.collect()} == {DenseVector}


def test_forest_is_identical_for_sparse_and_dense_vectors(vectors, dense):
    forests = [
        random_forest(num_trees=5, max_depth=4).fit(dataset.training)
        for dataset in (vectors, dense)
    ]
    assert forests[0].featureImportances == forests[1].featureImportances
    assert_rows_equal(*(with_probability(forest, dense.holdout) for forest in forests))


def test_boosting_losses_match_for_sparse_and_dense_vectors(vectors, dense):
    assert_rows_equal(
        *(
            loss_curve(boosted_trees(iterations=2).fit(dataset.training), dataset)
            for dataset in (vectors, dense)
        )
    )


def test_vectors_are_compressed_before_shuffle_and_sort(data):
    plan = physical_plan(tree_vectors(data, store=lambda df: df).rows)
    post_shuffle_plan, pre_shuffle_plan = plan.split("Exchange", 1)
    assert "UDF(" in pre_shuffle_plan and "UDF(" not in post_shuffle_plan


@pytest.mark.parametrize("largest_key_rows", [1, 10_000])
def test_vector_conversion_preserves_partitioning_and_row_order(
    spark, largest_key_rows
):
    input_df = spark.range(300).selectExpr(
        "id % 70 as transaction_id", "array(0D, double(id % 3)) as features"
    )

    def vectorise(df):
        return df.withColumn("features", array_to_vector(col("features")))

    partitions = (
        repartition_by_content(input_df, largest_key_rows, 8_000, vectorise)
        .rdd.glom()
        .collect()
    )
    assert len(partitions) == 4 and sum(map(len, partitions)) == 300
    assert (
        partitions
        == vectorise(repartition_by_content(input_df, largest_key_rows, 8_000))
        .rdd.glom()
        .collect()
    )
