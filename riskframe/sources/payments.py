"""Readers for the payment tables and for the template and model inputs used in serving."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.execution import run_concurrently
from riskframe.operators.identity import Payments
from riskframe.operators.preparation import (
    LabelledData,
    ModelInput,
    TrainingRules,
    fit_preparation,
)
from riskframe.operators.serving import InputLayout, Template, collect_inputs
from riskframe.sources.model_store import load_preparation, version_folder
from riskframe.sources.tables import has_table, read_table

# Flags rows of a pre-joined table that matched an identity record. Not a model input.
HAS_IDENTITY = "has_identity"


def read_dataset(
    spark: SparkSession, data_dir: str, dataset: str, one_line_records: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the transaction and identity tables of the ``train`` or ``test`` dataset."""
    names = (f"{dataset}_transaction", f"{dataset}_identity")
    return tuple(
        run_concurrently(
            spark,
            [
                partial(read_table, spark, data_dir, name, one_line_records)
                for name in names
            ],
        )
    )


def read_payments(
    spark: SparkSession, data_dir: str, dataset: str, one_line_records: bool = False
) -> Payments:
    """Read the ``train`` or ``test`` payments from the raw tables, falling back to the pre-joined table."""
    joined_table = f"{dataset}_joined"
    if has_table(spark, data_dir, f"{dataset}_transaction") or not has_table(
        spark, data_dir, joined_table
    ):
        return Payments(*read_dataset(spark, data_dir, dataset, one_line_records))
    return Payments(
        read_table(spark, data_dir, joined_table, one_line_records).drop(HAS_IDENTITY)
    )


def read_labelled(
    spark: SparkSession,
    data_dir: str,
    rules: TrainingRules = TrainingRules(),
    one_line_records: bool = False,
) -> LabelledData:
    """Read the labelled payments with their identity records and fit the preprocessing on them."""
    return fit_preparation(
        read_payments(spark, data_dir, "train", one_line_records), rules
    )


def read_template(
    spark: SparkSession, data_dir: str, columns: Collection[str] | None = None
) -> Template:
    """Build the serving template from the first unlabelled payment, optionally limited to ``columns``."""
    return Template.take(read_payments(spark, data_dir, "test"), columns=columns)


def read_inputs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> list[ModelInput]:
    """Read the inputs of the latest model in ``model_dir``, or the ``model_inputs`` table if ``model_dir`` is None."""
    if model_dir is None:
        return collect_inputs(read_table(spark, data_dir, "model_inputs"))
    return load_preparation(spark, version_folder(model_dir)).inputs


def read_inputs_and_template(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[list[ModelInput], Template]:
    """Return the model inputs from :func:`read_inputs` and the serving template for those columns."""
    steps = [
        partial(read_inputs, spark, data_dir, model_dir),
        partial(read_payments, spark, data_dir, "test"),
    ]
    inputs, payments = run_concurrently(spark, steps)
    return inputs, Template.take(
        payments, columns=[model_input.feature for model_input in inputs]
    )


def read_layout(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> InputLayout:
    """Build the layout used to align records with the model inputs from :func:`read_inputs`."""
    return InputLayout.of(*read_inputs_and_template(spark, data_dir, model_dir))
