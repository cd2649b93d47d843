"""Jobs that ingest raw inputs, join them and export records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.execution import run_concurrently, repartition_small_input
from riskframe.operators.cleaning import nans_to_null
from riskframe.operators.frames import create_small_dataframe, union_named_tables
from riskframe.operators.identity import Payments, join_coverage
from riskframe.operators.profile import column_stats
from riskframe.operators.serving import SAMPLE_ROWS, Template
from riskframe.schema import AMOUNT, DATASETS, KEY, LABEL, RAW_TABLES, TIME
from riskframe.sources.exports import export_csv, export_json
from riskframe.sources.folders import job_folder
from riskframe.sources.payments import HAS_IDENTITY, read_dataset, read_payments
from riskframe.sources.tables import read_csv_table, read_table, write_table

__all__ = [
    "ingest_raw_csv",
    "merge_identity",
    "identity_coverage",
    "export_json_records",
    "sample_template_export",
]


def ingest_raw_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Stage the four raw CSV inputs as Parquet tables, and return control totals for each staged column.

    Other jobs can use the output directory as their ``data_dir`` to benefit from column pruning. Multiline
    values are supported by default, which limits reads to one task per file. If no value contains a line
    break, set ``one_line_records`` to let Spark split large files.
    """
    job_dir = job_folder(spark, output_dir, "ingest_raw_csv")
    # Open all four inputs before writing, so a missing or conflicting input leaves the existing tables intact.
    raw_dfs = run_concurrently(
        spark,
        [
            partial(read_csv_table, spark, data_dir, name, one_line_records)
            for name in RAW_TABLES
        ],
    )
    staged_dfs = run_concurrently(
        spark,
        [
            partial(write_table, df, job_dir, name)
            for df, name in zip(raw_dfs, RAW_TABLES)
        ],
    )
    return union_named_tables(
        {name: column_stats(df) for name, df in zip(RAW_TABLES, staged_dfs)},
        "table_name",
    ).select(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "null_count",
        "text_length",
        "number_sum",
    )


def merge_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join payments to identities, write ``train_joined`` and ``test_joined``, and return their main columns.

    Downstream jobs that use the output directory as their ``data_dir`` skip the join.
    """
    job_dir = job_folder(spark, output_dir, "merge_identity")

    def write_joined_dataset(dataset: str) -> DataFrame:
        transactions, identities = read_dataset(spark, data_dir, dataset)
        joined_df = Payments(
            transactions, identities.withColumn(HAS_IDENTITY, lit(True))
        ).joined(repartition_small_input)
        flagged_df = joined_df.withColumn(HAS_IDENTITY, col(HAS_IDENTITY).isNotNull())
        label = (
            LABEL if LABEL in joined_df.columns else lit(None).cast("int").alias(LABEL)
        )
        return write_table(flagged_df, job_dir, f"{dataset}_joined").select(
            KEY,
            label,
            AMOUNT,
            "card1",
            HAS_IDENTITY,
            "id_01",
            "id_31",
            "device_type",
            "device_info",
        )

    joined_dfs = run_concurrently(
        spark, [partial(write_joined_dataset, dataset) for dataset in DATASETS]
    )
    return union_named_tables(dict(zip(DATASETS, joined_dfs)), "dataset")


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, orphan rows and fan-out for each dataset's identity join.

    Returns one row each for ``train`` and ``test``. Orphans are identity rows with no matching payment.
    ``multiplying_ids`` counts join keys where a payment matches multiple identity rows, which is why
    ``joined_rows`` can exceed ``transaction_rows``.
    """
    return union_named_tables(
        {
            dataset: join_coverage(*read_dataset(spark, data_dir, dataset))
            for dataset in DATASETS
        },
        "dataset",
    )


def export_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the unlabelled payments as JSON, and return selected columns read back from the export.

    Writes all columns to ``test_records.json``. Standard JSON does not support NaN, so each NaN becomes null
    and is counted in the row's ``nan_cells``. Strings are unchanged, including the literal ``NaN``.
    """
    records = nans_to_null(
        repartition_small_input(read_table(spark, data_dir, "test_transaction")),
        count_as="nan_cells",
    )
    exported_df = export_json(
        records, job_folder(spark, output_dir, "export_json_records"), "test_records"
    )
    return exported_df.select(
        KEY, AMOUNT, "dist1", "d4", "d15", "p_emaildomain", "nan_cells"
    )


def sample_template_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the first 50 unlabelled payments as CSV and JSON upload templates for clients.

    Rows are ordered by id and then by the identity columns, so the output does not depend on the storage
    layout. Missing numbers are filled with 0 and missing strings with ``Unknown``. Row 1 supplies the
    default values for serving.
    """
    template = Template.take(read_payments(spark, data_dir, "test"), SAMPLE_ROWS)
    rows = [
        (sample_no, *sample.values())
        for sample_no, sample in enumerate(template.samples, 1)
    ]
    sample_df = create_small_dataframe(spark, rows, f"sample_no int, {template.schema}")
    job_dir = job_folder(spark, output_dir, "sample_template_export")
    single_partition_df = sample_df.drop("sample_no").coalesce(1)
    run_concurrently(
        spark,
        [
            partial(export, single_partition_df, job_dir, "upload_template")
            for export in (export_csv, export_json)
        ],
    )
    return sample_df.select(
        "sample_no",
        KEY,
        TIME,
        AMOUNT,
        "product_cd",
        "card1",
        "dist1",
        "r_emaildomain",
        "id_01",
        "device_type",
    )
