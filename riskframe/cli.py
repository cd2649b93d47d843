"""Run any job from the command line: ``riskframe JOB --input FOLDER [--output FOLDER] [--model FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.execution import WIDE_ROW_CONFIG, session_defaults
from riskframe.plans import (
    cleaning,
    dashboard,
    encoding,
    evaluation,
    features,
    ingestion,
    profiling,
    requests,
    scoring,
    training,
    uploads,
)
from riskframe.sources.tables import write_table
from riskframe.streaming import requests as request_streams
from riskframe.streaming import scores as score_streams
from riskframe.streaming.streams import TriggerConfig

PREVIEW_ROWS = 20

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_JOB_MODULES = (
    ingestion,
    profiling,
    cleaning,
    features,
    encoding,
    training,
    evaluation,
    requests,
    uploads,
    scoring,
    dashboard,
    request_streams,
    score_streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

# Maps each directory parameter of a job to (CLI flag, help text, required).
_DIRECTORY_OPTIONS = {
    "data_dir": ("--input", "folder of the input tables", True),
    "upload_dir": ("--uploads", "folder of the uploaded CSV files", True),
    "output_dir": ("--output", "folder for what the job writes", True),
    "model_dir": ("--model", "folder that a training job published to", False),
}
_SETTING_TYPES = {"int": int, "float": float, "str | None": str}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.name in _DIRECTORY_OPTIONS:
        option, help_text, required = _DIRECTORY_OPTIONS[parameter.name]
        parser.add_argument(
            option, dest=parameter.name, required=required, help=help_text
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=TriggerConfig.files_per_batch,
            help="most files a batch",
        )
        parser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running, and look for files at this interval",
        )
    elif parameter.annotation == "bool":
        parser.add_argument(option, action="store_true")
    elif parameter.annotation in _SETTING_TYPES:
        option_type = _SETTING_TYPES[parameter.annotation]
        parser.add_argument(
            option,
            type=option_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS
) -> argparse.Namespace:
    """Parse command-line arguments. Each job's options are derived from its function signature."""
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=PREVIEW_ROWS,
            metavar="ROWS",
            help="result rows to print",
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="also write the whole result there as JOB.parquet",
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and print a preview of its result."""
    job_params = inspect.signature(options.function).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in job_params
    }
    if "pace" in job_params:
        job_kwargs["pace"] = TriggerConfig(
            options.files_per_batch, options.poll_seconds
        )
    result = options.function(spark, **job_kwargs)
    if options.save_result:
        result = write_table(result, options.save_result, options.job)
    if options.show:
        result.show(options.show, truncate=40)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job in its own Spark session. Master, memory and other settings come from ``spark-submit``."""
    options = parse_arguments(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"riskframe {options.job}")
        .config(map=_SESSION_CONFIG)
        .getOrCreate()
    )
    try:
        with session_defaults(spark, WIDE_ROW_CONFIG):
            run(spark, options)
    except (FileNotFoundError, FileExistsError) as exc:
        sys.exit(f"riskframe: {exc}")
    finally:
        spark.stop()
