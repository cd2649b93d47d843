"""Utilities for reading CSV files with a header row."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from riskframe.functions.columns import quoted

# RFC 4180 quoting, with leading and trailing whitespace preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def canonical_name(name: str) -> str:
    """Lowercase a column name and remove its underscores, so that spelling variants compare equal."""
    return name.replace("_", "").lower()


def normalise_names(names: Sequence[str], known: Iterable[str] = ()) -> list[str]:
    """Replace hyphens with underscores in column names, raising ``ValueError`` if the result has duplicates.

    A name that differs from a ``known`` name only in case and underscores is mapped to that name,
    for example ``isFraud`` to ``is_fraud``.
    """
    known_by_canonical = {canonical_name(name): name for name in known}
    underscored = [name.replace("-", "_") for name in names]
    normalised = [
        known_by_canonical.get(canonical_name(name), name) for name in underscored
    ]
    duplicates = sorted(
        name for name, count in Counter(normalised).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"Column names clash after renaming: {', '.join(duplicates)}")
    return normalised


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, and normalise the column names.

    With ``column_types``, columns may appear in any order, undeclared columns are read as strings, and a value
    that cannot be parsed as its type fails the read. Otherwise the schema is inferred, which costs an extra pass.

    By default, quoted values may contain newlines. Each file must then use consistent line endings and is read
    by a single task, because record boundaries cannot be found mid-file. Set ``one_line_records`` only if every
    record is on one line: files of any size can then be split across tasks, and blank lines are skipped.
    """
    first_line = spark.read.text(path).filter(trim("value") != "").first()
    if first_line is None:
        raise ValueError(f"No header line in {path}")
    header = next(csv.reader([first_line.value]))
    names = normalise_names(header, column_types or ())
    reader = spark.read.options(
        **DIALECT, header=True, mode="FAILFAST", multiLine=not one_line_records
    )
    if column_types is None:
        return reader.csv(path, inferSchema=True, enforceSchema=False).toDF(*names)
    schema = ", ".join(
        f"{quoted(raw_name)} {column_types.get(name, 'string')}"
        for raw_name, name in zip(header, names)
    )
    return reader.csv(path, schema=schema, enforceSchema=False).toDF(*names)
