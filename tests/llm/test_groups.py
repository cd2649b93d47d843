"""Tests that the skew-resistant grouping helpers return the same results as their naive equivalents."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql.functions import count, expr, spark_partition_id

from riskframe.llm.components import connected_components
from riskframe.llm.groups import (
    bounded_sample,
    with_group_row_number,
    with_group_aggregates,
)
from riskframe.llm.workspace import materialize, workspace
from riskframe.operators.frames import create_small_dataframe
from tests.support import NO_BROADCASTS, settings

NO_COALESCE_CONF = NO_BROADCASTS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def test_skewed_group_is_fully_aggregated_and_spread_across_partitions(spark):
    df = spark.range(0, 6000, 1, 2).withColumn(
        "key", expr("if(id < 4000, -1, id div 2)")
    )
    with settings(spark, NO_COALESCE_CONF):
        aggregated = with_group_aggregates(
            df, ["key"], ["id"], count("*").alias("size")
        )
        actual = aggregated.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.size for row in actual) == {4000: 4000, 2: 2000}
    assert max(Counter(row.task for row in actual).values()) < 1000


def test_row_numbers_are_contiguous_and_independent_of_size_estimates(spark):
    df = spark.range(500).withColumn("key", expr("if(id < 400, 0, id % 3)"))
    size_estimates = {0: 1, 1: 99, 2: 99}, {0: 13, 1: 1, 2: 1}
    first, second = (
        sorted(with_group_row_number(df, "key", ["id"], "no", sizes).collect())
        for sizes in size_estimates
    )
    assert first == second
    for key, size in Counter(row.key for row in second).items():
        assert sorted(row.no for row in second if row.key == key) == list(range(size))


def test_row_numbering_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 9000, 1, 1).selectExpr(
        "if(id < 6000, -1, id) as id", "0L as key"
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = (
            with_group_row_number(df, "key", ["id"], "no", {0: 1})
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.no for row in actual) == list(range(9000))
    assert sum(row.id == -1 for row in actual) == 6000
    assert max(Counter(row.task for row in actual).values()) < 1000


def test_sample_is_bounded_and_deterministic(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 100, ["id"]).collect()
        for num_partitions in (1, 7)
    )
    assert len(first) == 100 and first == second
    assert bounded_sample(spark.range(30), 100, ["id"]).count() == 30


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(10, 30)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "node bigint, other bigint"), materialize
    )
    expected = (
        {2: 1, 50: 10}
        | dict.fromkeys(range(11, 30), 10)
        | dict.fromkeys(range(101, 160), 100)
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected.items())


def test_workspace_cleans_up_its_tables_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    with workspace(spark) as store:
        assert store(spark.range(3)).count() == 3
        assert len(set(os.listdir(checkpoint_dir)) - entries_before) == 1
    assert set(os.listdir(checkpoint_dir)) == entries_before
