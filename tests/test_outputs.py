"""Tests for the tables and files that jobs write alongside their results. Uploaded files are synthetic."""

from __future__ import annotations

import csv
import json

import pytest
from riskframe.plans import cleaning, dashboard, ingestion
from riskframe.plans.cleaning_sql import CLASS_BALANCE_SQL, DROP_SPARSE_COLUMNS_SQL
from riskframe.plans.common_sql import (
    SPLIT_NAME,
    TEST_JOINED,
    TEST_JOINED_TYPES,
    TRAIN_JOINED,
    TRAIN_JOINED_TYPES,
    text_column_names,
    fill_nulls_with_unknown,
)
from riskframe.sources.model_store import load_preparation
from riskframe.sources.tables import read_csv_table, read_table
from tests.support import assert_matches_sql, assert_rows_equal, run_sql


@pytest.mark.parametrize(
    ("job", "table", "source"),
    [
        (ingestion.merge_identity, "test_joined", TEST_JOINED),
        (
            cleaning.fill_unknown,
            "train_filled",
            fill_nulls_with_unknown(
                TRAIN_JOINED, text_column_names(TRAIN_JOINED_TYPES)
            ),
        ),
        (
            cleaning.train_holdout_split,
            "train_split",
            f"(SELECT *, {SPLIT_NAME} AS split_name FROM train_transaction)",
        ),
    ],
    ids=["joined", "filled", "split"],
)
def test_wide_tables_are_written_with_all_columns(
    spark, awkward_dir, tmp_path, job, table, source
):
    job(spark, awkward_dir, str(tmp_path))
    written_df = read_table(spark, str(tmp_path), table).drop(
        "has_identity", "filled_cells"
    )
    assert_matches_sql(written_df, f"FROM {source}", awkward_dir)


def test_drop_sparse_columns_leaves_retained_columns_unchanged(
    spark, awkward_dir, tmp_path
):
    report_df = cleaning.drop_sparse_columns(spark, awkward_dir, str(tmp_path))
    retained_columns = ", ".join(
        row.column_name for row in report_df.where("kept").orderBy("kept_no").collect()
    )
    written_df = read_table(spark, str(tmp_path), "train_dense")
    assert_matches_sql(
        written_df, f"SELECT {retained_columns} FROM {TRAIN_JOINED}", awkward_dir
    )


def test_prepare_training_data_imputes_missing_values_and_saves_fitted_state(
    spark, awkward_dir, tmp_path
):
    cleaning.prepare_training_data(spark, awkward_dir, str(tmp_path))
    preparation = load_preparation(spark, str(tmp_path))
    column_report = run_sql(DROP_SPARSE_COLUMNS_SQL, awkward_dir).to_pandas()
    assert set(preparation.dropped) == set(
        column_report.column_name[~column_report.kept]
    )
    assert (preparation.medians["v2"], preparation.medians["v3"]) == (0.0, 0.1)
    prepared_pdf = read_table(spark, str(tmp_path), "prepared").toArrow().to_pandas()
    assert not set(preparation.dropped) & set(prepared_pdf.columns)
    assert (
        not prepared_pdf[column_report.column_name[column_report.kept]]
        .isna()
        .any(axis=None)
    )
    assert_matches_sql(
        read_table(spark, str(tmp_path), "prepared_balance"),
        CLASS_BALANCE_SQL,
        awkward_dir,
    )


def test_exported_json_is_valid_and_complete(spark, awkward_dir, tmp_path):
    result_df = ingestion.export_json_records(spark, awkward_dir, str(tmp_path))
    files = (tmp_path / "test_records.json").glob("part-*")
    records = [
        json.loads(line, parse_constant=pytest.fail)
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert [len(record) for record in records] == [394] * result_df.count()


def test_upload_template_is_single_file_with_all_columns_except_label(
    spark, awkward_dir, tmp_path
):
    sample = sorted(
        ingestion.sample_template_export(spark, awkward_dir, str(tmp_path)).collect()
    )
    (file,) = (tmp_path / "upload_template.csv").glob("part-*")
    with file.open(newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == list(TEST_JOINED_TYPES)
    assert [int(row[0]) for row in rows] == [row.transaction_id for row in sample]
    (file,) = (tmp_path / "upload_template.json").glob("part-*")
    assert [list(json.loads(line)) for line in file.read_bytes().splitlines()] == [
        header
    ] * len(sample)


def test_exported_scores_match_returned_rows_after_rerun(
    spark, tiny_dir, awkward_dir, tmp_path
):
    dashboard.export_scored_rows(spark, tiny_dir, str(tmp_path))
    result_df = dashboard.export_scored_rows(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(read_csv_table(spark, str(tmp_path), "scored_rows"), result_df)
