"""Tests for weighted shard assignment, minimal data movement on resharding and contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from riskframe.llm.jobs import shard_documents
from riskframe.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    read_input_rows,
    edge_case_rows,
    table,
)
from tests.support import assert_rows_equal, physical_plan


def assert_contiguous_slots(rows: list) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_distribution_matches_weights_and_keys_move_only_to_or_from_changed_shard(
    spark,
):
    weights = {0: 1.0, 1: 2.0, 5: 5.0}
    layouts = weights, weights | {2: 2.0}, {0: 1.0, 5: 5.0}, weights | {1: 4.0}
    rows = (
        spark.range(20_000)
        .select(*(shard_for_key(col("id"), layout) for layout in layouts))
        .collect()
    )
    fractions = {
        shard: count / len(rows)
        for shard, count in Counter(row[0] for row in rows).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 1: 2 / 8, 5: 5 / 8}, abs=0.01)
    for original, after_add, after_remove, after_reweight in rows:
        assert (
            after_add in (original, 2)
            and original in (after_remove, 1)
            and after_reweight in (original, 1)
        )
    assert sum(row[1] == 2 for row in rows) / len(rows) == pytest.approx(0.2, abs=0.01)


def test_job_returns_manifest_of_written_shards(spark, sample_dir, tmp_path):
    result = shard_documents(spark, sample_dir, str(tmp_path))
    texts = read_input_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    ]
    assert_rows_equal(result.select("doc_id", "size", "text_crc32", "law"), expected)
    rows = result.collect()
    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert {path.name for path in (tmp_path / "shards.parquet").glob("shard=*")} == {
        f"shard={shard}" for shard in range(16)
    }


def test_assigns_slot_to_every_edge_case_row(spark):
    documents = table(spark, edge_case_rows() + [(1, "copy")] * 40).withColumn(
        "Slot", lit("old")
    )
    assigned = assign_shards(documents, equal_shard_weights(4))
    assert "Python" not in physical_plan(assigned)
    assert_extra_columns_preserved(assigned)
    assert assigned.columns == [*documents.columns[:-1], "shard", "slot"]
    rows = assigned.collect()
    assert len(rows) == len(edge_case_rows()) + 40
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    int_id_documents = documents.withColumn(
        "doc_id", col("doc_id").cast("int")
    ).repartition(5)
    assert Counter(
        assign_shards(int_id_documents, equal_shard_weights(4)).collect()
    ) == Counter(rows)


def test_heavily_duplicated_rows_share_one_shard_and_preserve_columns(spark):
    assigned = assign_shards(
        table(spark, edge_case_rows() + [(None, None)] * 3000), equal_shard_weights(4)
    )
    assert_extra_columns_preserved(assigned.filter("doc_id is null and text is null"))
    rows = assigned.collect()
    assert (
        len(rows) == len(edge_case_rows()) + 3000
        and len({row.shard for row in rows if row.doc_id is None}) == 1
    )
    assert_contiguous_slots(rows)


def test_does_not_overwrite_existing_shards(spark, tmp_path):
    written = write_shards(
        table(spark, [(1, "first")]), str(tmp_path), equal_shard_weights(2)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(
            table(spark, [(2, "second")]), str(tmp_path), equal_shard_weights(2)
        )
    assert [row.text for row in written.collect()] == ["first"]


def test_handles_empty_input_and_rejects_invalid_weights(spark, tmp_path):
    assert write_shards(
        table(spark, []), str(tmp_path), equal_shard_weights(3)
    ).isEmpty()
    for weights in ({}, {0: 0.0}, {0: float("nan")}):
        with pytest.raises(ValueError, match="positive"):
            shard_for_key(lit(1), weights)
