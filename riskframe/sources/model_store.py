"""Model persistence. A model folder holds ``latest`` and ``runs/<run id>``, each a forest and its preprocessing state.

The preprocessing state is stored in the ``preparation`` table, with one row per column or feature: its ``name``,
its ``kind``, its ``slot_no`` in the feature vector (if any), its ``median`` or ``categories``, and the id of the
forest that was fitted with it.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Row, SparkSession

from riskframe.execution import run_concurrently
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.preparation import CATEGORICAL, Preparation
from riskframe.operators.scoring import Scorer
from riskframe.schema import TIME
from riskframe.sources.folders import join_path, exists
from riskframe.sources.tables import table_path, write_table

_FOREST = "forest"
_PREPARATION = "preparation"
_SCHEMA = "row_no int, name string, kind string, slot_no int, median double, categories array<string>, forest_id string"


def new_run_id() -> str:
    """Return a run id from the current UTC time, formatted as ``yyyymmdd_HHMMSS``."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}"


def version_folder(model_dir: str, run_id: str | None = None) -> str:
    """Return the model path for ``run_id``, or the latest model's path if no run id is given."""
    return (
        join_path(model_dir, "runs", run_id)
        if run_id
        else join_path(model_dir, "latest")
    )


def save_preparation(
    spark: SparkSession,
    preparation: Preparation,
    folder: str,
    forest_id: str | None = None,
) -> None:
    """Save the preprocessing state: model inputs and their kinds, medians, categories and dropped columns."""
    entries = [(name, kind, slot_no) for slot_no, name, kind in preparation.inputs]
    entries += [(name, "time", None) for name in preparation.medians if name == TIME]
    entries += [(name, "dropped", None) for name in preparation.dropped]
    medians = {name: float(median) for name, median in preparation.medians.items()}
    rows = [
        (
            row_no,
            name,
            kind,
            slot_no,
            medians.get(name),
            preparation.categories.get(name),
            forest_id,
        )
        for row_no, (name, kind, slot_no) in enumerate(entries)
    ]
    write_table(
        create_small_dataframe(spark, rows, _SCHEMA).coalesce(1), folder, _PREPARATION
    )


def load_preparation(spark: SparkSession, folder: str) -> Preparation:
    """Load the preprocessing state saved by :func:`save_preparation`."""
    return _preparation_from_rows(_read_preparation_rows(spark, folder))


def _read_preparation_rows(spark: SparkSession, folder: str) -> list[Row]:
    if not exists(spark, table_path(folder, _PREPARATION)):
        raise _model_not_found_error(folder)
    return sorted(
        spark.read.schema(_SCHEMA).parquet(table_path(folder, _PREPARATION)).collect()
    )


def _preparation_from_rows(rows: list[Row]) -> Preparation:
    return Preparation(
        medians={
            row["name"]: row["median"] for row in rows if row["median"] is not None
        },
        categories={
            row["name"]: row["categories"] for row in rows if row["kind"] == CATEGORICAL
        },
        dropped=[row["name"] for row in rows if row["kind"] == "dropped"],
    )


def save_scorer(spark: SparkSession, scorer: Scorer, folder: str) -> None:
    """Save a forest and its preprocessing state to a folder, overwriting any existing model."""
    save_forest = partial(
        scorer.forest.write().overwrite().save, join_path(folder, _FOREST)
    )
    run_concurrently(
        spark,
        [
            save_forest,
            partial(
                save_preparation, spark, scorer.preparation, folder, scorer.forest.uid
            ),
        ],
    )


def load_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Load a self-contained saved model, raising if its forest and preprocessing state are from different runs."""
    if not exists(spark, join_path(folder, _FOREST)):
        raise _model_not_found_error(folder)
    load_forest = partial(
        RandomForestClassificationModel.load, join_path(folder, _FOREST)
    )
    rows, forest = run_concurrently(
        spark, [partial(_read_preparation_rows, spark, folder), load_forest]
    )
    if {row.forest_id for row in rows} != {forest.uid}:
        raise ValueError(
            f"The forest and the preparation in {folder} are from different runs: publish again"
        )
    return Scorer(_preparation_from_rows(rows), forest)


def _model_not_found_error(folder: str) -> FileNotFoundError:
    return FileNotFoundError(f"No saved model in {folder}: train and publish one first")


def publish_scorer(
    spark: SparkSession, scorer: Scorer, model_dir: str, run_id: str
) -> None:
    """Save a model as a new run before overwriting ``latest``, so that a failed write cannot lose a model."""
    run_dir = version_folder(model_dir, run_id)
    if exists(spark, run_dir):
        raise FileExistsError(f"Run {run_id} is already published in {model_dir}")
    save_scorer(spark, scorer, run_dir)
    save_scorer(spark, scorer, version_folder(model_dir))
