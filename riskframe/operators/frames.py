"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of fitted values or column metadata via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_named_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables with the same columns, prepending a column with each row's source table name."""
    tagged_dfs = (
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
