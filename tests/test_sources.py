"""Tests for reading and writing tables and resolving output paths. All file contents are synthetic."""

from __future__ import annotations

import json
import math
from types import SimpleNamespace

import pytest

from riskframe.execution import stage
from riskframe.operators.frames import create_small_dataframe
from riskframe.plans.ingestion import ingest_raw_csv
from riskframe.sources.csv_files import normalise_names, read_csv
from riskframe.sources.folders import job_folder, shared_folder
from riskframe.sources.tables import read_table, write_table
from tests.support import assert_rows_equal, settings


def test_column_names_are_normalised():
    assert normalise_names(["id-01", "A b", "isFraud"]) == ["id_01", "A b", "isFraud"]
    assert normalise_names(["isFraud", "V-1", "Other"], known=["is_fraud", "v1"]) == [
        "is_fraud",
        "v1",
        "Other",
    ]


@pytest.mark.parametrize("header", ["a-b,a_b", "a,a"])
def test_column_name_collisions_are_rejected(spark, tmp_path, header):
    (tmp_path / "t.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="clash"):
        read_table(spark, str(tmp_path), "t")


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_transaction"):
        ingest_raw_csv(spark, str(tmp_path))


def test_csv_columns_are_resolved_by_name_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "test_identity.csv").write_bytes(
        b"DeviceType,id-01,TransactionID,note\r\nmobile,-5,7,x\r\n"
    )
    df = read_table(spark, str(tmp_path), "test_identity")
    assert (
        df.schema.simpleString()
        == "struct<device_type:string,id_01:double,transaction_id:bigint,note:string>"
    )
    assert_rows_equal(df, [("mobile", -5.0, 7, "x")])


@pytest.mark.parametrize(
    ("body", "by_default", "line_by_line"),
    [
        (b"\r\n1,w,x,y\n2,w,x,y\r\n", None, [(1, "w", "x", "y"), (2, "w", "x", "y")]),
        (b"\n1,w,x,y\n   \n", None, [(1, "w", "x", "y")]),
        (b'\n1,5" x,"p\nq",7" y\n', [(1, '5" x', "p\nq", '7" y')], None),
    ],
    ids=["mixed endings", "line of spaces", "quoted line break"],
)
def test_csv_parse_mode_depends_only_on_one_line_records_flag(
    spark, tmp_path, body, by_default, line_by_line
):
    (tmp_path / "t.csv").write_bytes(b"no,a,b,c" + body)
    for one_line_records, expected in ((False, by_default), (True, line_by_line)):
        df = read_csv(spark, str(tmp_path / "t.csv"), {"no": "int"}, one_line_records)
        if expected:
            assert_rows_equal(df, expected)
        else:
            with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
                df.collect()


def test_single_line_records_are_read_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "t.csv").write_text("\n".join(["no", *map(str, range(10_000))]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(
            spark, str(tmp_path / "t.csv"), {"no": "int"}, one_line_records=True
        )
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_rows_equal(df, [(i,) for i in range(10_000)])


def test_csv_types_are_inferred_for_unknown_tables(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a-1,b,c\n1,2.5,NA\n2,3,4\n")
    assert read_table(spark, str(tmp_path), "t").dtypes == [
        ("a_1", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


def test_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "test_identity.csv").write_text("transaction_id,id_01\n1,many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "test_identity").collect()


def test_rerun_overwrites_entire_table_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_table(
            create_small_dataframe(spark, [("a", 1)], "part string, n int"),
            str(tmp_path),
            "t",
            ["part"],
        )
        overwritten_df = write_table(
            create_small_dataframe(spark, [("b", 2)], "part string, n int"),
            str(tmp_path),
            "t",
            ["part"],
        )
    assert_rows_equal(overwritten_df, [("b", 2)])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_staging_files_are_written_to_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    assert job_folder(spark, None, "job").startswith(checkpoint_dir)
    assert job_folder(spark, None, "job") != job_folder(spark, None, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
