"""Tests that every job with reference SQL matches it on sample data, edge cases and empty tables."""

from __future__ import annotations

from functools import partial

import pytest

from riskframe.cli import JOBS
from riskframe.execution import run_concurrently
from tests.support import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize("name", list(filter(get_reference_sql, JOBS)))
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_job(data_dir: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    run_concurrently(
        spark,
        [
            partial(check_job, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        ],
    )
