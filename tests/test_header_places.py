"""Tests for locating model input columns in upload headers. All test files are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from riskframe.functions import csv_text
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.serving import InputLayout
from riskframe.operators.uploads import align_lines, read_headers
from tests.support import assert_rows_equal, physical_plan

EDGE_CASE_NAMES = ["", " a", "A", "a", "a.b", 'q"`\\', "é😀", "\n\0", "_corrupt_record"]


@pytest.mark.parametrize(
    "wanted",
    [[], ["a"], ["b", "a", "b"], [*EDGE_CASE_NAMES, *(f"v{i}" for i in range(400))]],
)
def test_field_positions_match_linear_search(spark, wanted):
    headers = [
        [],
        ["x", "x"],
        ["x" * 60_000, "a", "b"],
        EDGE_CASE_NAMES[::-1],
        [f"v{i}" for i in range(900, 0, -3)],
    ]
    df = create_small_dataframe(
        spark, enumerate(headers), "no int, names array<string>"
    )
    actual = dict(
        df.select("no", csv_text.field_positions(col("names"), wanted)).collect()
    )
    assert actual == {
        i: [header.index(name) if name in header else -1 for name in wanted]
        for i, header in enumerate(headers)
    }


def test_header_is_not_rescanned_per_input_column(spark):
    headers = read_headers(
        spark.range(1).selectExpr("id as upload_id", "'m1,v-2,note,v1' as header_line")
    )
    lines = spark.range(1).selectExpr(
        "id as upload_id", "1L as line_no", "'T,2,x,1' as line_text"
    )
    layout = InputLayout({"v1": 7.0, "v_2": 8.0, "v3": 9.0}, ["m1", "m2"])
    aligned = align_lines(lines, headers, layout).select("numbers", "categories")
    array_position_calls = physical_plan(aligned).split("array_position(")[1:]
    assert not any("lambda" in call.partition(")")[0] for call in array_position_calls)
    assert_rows_equal(aligned, [([1.0, 2.0, 9.0], ["T", "Unknown"])])
