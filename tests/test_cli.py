"""Tests for the CLI and the README's job list."""

from __future__ import annotations

from pathlib import Path

import pytest

from riskframe.cli import JOBS, parse_arguments, run
from riskframe.plans.dashboard_sql import RISK_BANDS_SQL
from riskframe.sources.tables import read_table
from tests.support import assert_matches_sql


def test_every_job_has_help_text_and_is_listed_in_readme(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parse_arguments([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_write_job_requires_output_argument(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["feature_table", "--input", "tables"])
    assert "--output" in capsys.readouterr().err


def test_save_result_writes_report(spark, tiny_dir, tmp_path):
    run(
        spark,
        parse_arguments(
            [
                "risk_bands",
                "--input",
                tiny_dir,
                "--save-result",
                str(tmp_path),
                "--show",
                "0",
            ]
        ),
    )
    assert_matches_sql(
        read_table(spark, str(tmp_path), "risk_bands"), RISK_BANDS_SQL, tiny_dir
    )
