"""Readers and writers for tables stored as ``NAME.parquet`` or ``NAME.csv``, each a file or a folder of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskframe.execution import WIDE_ROW_CONFIG, session_defaults, stage
from riskframe.schema import RAW_TABLES
from riskframe.sources.csv_files import read_csv
from riskframe.sources.folders import join_path, exists

# A task falls back to sorting its remaining rows once this many writers are open, so two partitions need a limit of 3.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of the named table in a folder."""
    return join_path(folder, f"{name}.{file_format}")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in a format that :func:`read_table` supports."""
    return any(
        exists(spark, table_path(folder, name, file_format))
        for file_format in ("parquet", "csv")
    )


def read_table(
    spark: SparkSession, folder: str, name: str, one_line_records: bool = False
) -> DataFrame:
    """Read a table from Parquet, falling back to CSV.

    Jobs scan a table repeatedly, a few columns at a time, so CSV is parsed once and staged. Parsing uses
    one task per file unless ``one_line_records`` is set, which requires that no value contains a newline.
    """
    if exists(spark, table_path(folder, name)):
        return spark.read.parquet(table_path(folder, name))
    if exists(spark, table_path(folder, name, "csv")):
        return stage(read_csv_table(spark, folder, name, one_line_records))
    raise FileNotFoundError(
        f"Input {name} is missing: {folder} has neither {name}.parquet nor {name}.csv"
    )


def read_csv_table(
    spark: SparkSession, folder: str, name: str, one_line_records: bool = False
) -> DataFrame:
    """Read a table from CSV with a header, applying the declared schema to raw payment tables."""
    path = table_path(folder, name, "csv")
    if not exists(spark, path):
        raise FileNotFoundError(f"Input {name} is missing: {folder} has no {name}.csv")
    return read_csv(spark, path, RAW_TABLES.get(name), one_line_records)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    replace: bool = True,
) -> DataFrame:
    """Write a Parquet table and read it back. If ``replace`` is False, raise if the table already exists."""
    path = table_path(folder, name)
    mode = "overwrite" if replace else "errorifexists"
    with session_defaults(df.sparkSession, WIDE_ROW_CONFIG):
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode, list(partition_by)
        )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.to(df.schema.toNullable()) if partition_by else written_df


def write_two_partitions(df: DataFrame, folder: str, name: str, side: str) -> DataFrame:
    """Write a table partitioned by the two-valued column ``side``, avoiding a sort that would spill wide rows."""
    with session_defaults(df.sparkSession, _CONCURRENT_WRITER_CONF):
        return write_table(df, folder, name, [side])


def append_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Append rows to a Parquet table, creating it if needed, and read back the full table."""
    df.write.parquet(table_path(folder, name), "append")
    return read_table(df.sparkSession, folder, name)


def write_with_quarantine(
    df: DataFrame, is_valid: Column, folder: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Write a table in one pass with the partitions ``outcome=accepted`` and ``outcome=quarantined``; return both."""
    outcome = when(is_valid, "accepted").otherwise("quarantined")
    written_df = write_table(
        df.withColumn("outcome", outcome), folder, name, ["outcome"]
    )
    return tuple(
        written_df.filter(col("outcome") == value).drop("outcome")
        for value in ("accepted", "quarantined")
    )
