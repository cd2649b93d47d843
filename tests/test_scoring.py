"""Tests that a saved model scores payments consistently across input channels. Requests and files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import re
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from riskframe.plans.common_sql import TEST_JOINED, TEST_JOINED_TYPES
from riskframe.plans.encoding_sql import PREPARE_TREE_SQL
from riskframe.plans.training import publish_model_run
from riskframe.sources.model_store import (
    load_scorer,
    publish_scorer,
    save_preparation,
    version_folder,
)
from riskframe.sources.tables import read_table
from tests.awkward import START
from tests.support import assert_rows_equal, run_sql, write_tables

QUARANTINE_PARTITION_PATH = "judged_requests.parquet/outcome=quarantined"


@pytest.fixture(scope="module")
def published(spark, tiny_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    return folder, publish_model_run(spark, tiny_dir, folder).toArrow()


@pytest.fixture(scope="module")
def model_dir(published):
    return published[0]


@pytest.fixture(scope="module")
def scorer(spark, model_dir):
    return load_scorer(spark, version_folder(model_dir))


def is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def format_csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def payments(tiny_dir):
    """Return payments with no missing values, so the imputation strategy cannot affect scores."""
    rng = random.Random(8)
    rows = run_sql(f"FROM {TEST_JOINED} ORDER BY ALL LIMIT 30", tiny_dir).to_pylist()
    for i, row in enumerate(rows):
        for name, dtype in TEST_JOINED_TYPES.items():
            if is_missing(row[name]) or row[name] == "":
                row[name] = "never seen" if dtype == "string" else rng.randrange(4)
        row |= {
            "transaction_id": i,
            "transaction_amt": rng.uniform(1, 900),
            "transaction_dt": rng.randrange(10**7),
        }
    return rows


@pytest.fixture(scope="module")
def channels_dir(payments, tmp_path_factory):
    """Write the same payments as tables, one JSON request, and a CSV upload with reversed, hyphenated columns."""
    columns = list(reversed(TEST_JOINED_TYPES))
    return write_tables(
        tmp_path_factory.mktemp("channels"),
        test_transaction=payments,
        test_identity=payments,
        score_requests=[
            {
                "request_id": 1,
                "received_at": START,
                "request_body": json.dumps(payments, indent=1),
            }
        ],
        upload_files=[
            {
                "upload_id": 1,
                "header_line": format_csv_line(["note", *columns]).replace("_", "-"),
            }
        ],
        upload_lines=[
            {
                "upload_id": 1,
                "line_no": line_no,
                "line_text": format_csv_line(
                    ["a, b", *(row[name] for name in columns)]
                ),
            }
            for line_no, row in enumerate(payments, 1)
        ],
    )


def test_all_model_copies_match_forest_scores_on_sql_reference_vectors(
    published, scorer, tiny_dir
):
    scores = published[1]
    holdout = (
        run_sql(PREPARE_TREE_SQL, tiny_dir).to_pandas().query("split_name == 'holdout'")
    )
    expected = [
        (
            transaction_id,
            *[float(scorer.forest.predictProbability(Vectors.dense(vector))[1])] * 3,
        )
        for transaction_id, vector in zip(holdout.transaction_id, holdout.features)
    ]
    assert_rows_equal(scores.drop_columns("run_id"), expected)
    assert re.fullmatch(r"\d{8}_\d{6}", *set(scores["run_id"].to_pylist()))


def test_published_run_cannot_be_overwritten(spark, published, scorer):
    with pytest.raises(FileExistsError):
        publish_scorer(spark, scorer, published[0], published[1]["run_id"][0].as_py())


def test_load_scorer_rejects_artifacts_from_different_runs(
    spark, model_dir, scorer, tmp_path
):
    folder = str(shutil.copytree(version_folder(model_dir), tmp_path / "latest"))
    save_preparation(spark, scorer.preparation, folder, forest_id="of a later run")
    with pytest.raises(ValueError, match="different runs"):
        load_scorer(spark, folder)
