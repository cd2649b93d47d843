"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskframe.llm.tokenizing import ID_TYPE, default_tokenizer_file
from riskframe.operators.frames import create_small_dataframe

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "DOC_",
    "facts",
    "salt",
    "record",
    "words",
    "length",
    "start",
    "rank",
    "count",
    "a.b",
    "seed",
)


def prose(seed: object, num_words: int, sentence: int = 9, line: int = 0) -> str:
    """Generate random words, with a period every ``sentence`` words and a newline every ``line`` words (0 for none)."""
    rng = random.Random(str(seed))
    text = ""
    for i in range(1, num_words + 1):
        text += "".join(rng.choices("aeioudklmnrstñé", k=rng.randint(3, 7))) + "." * (
            i % sentence == 0
        )
        text += "\n" if line and i % line == 0 else " "
    return text[:-1]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long text, null ids, a duplicate id and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, prose("long", 30_000, line=30)),
        (None, prose("no id", 60)),
        (None, prose("no id either", 60)),
        (None, None),
        (9005, prose("one", 60)),
        (9005, prose("other", 60)),
        *[(9006, prose("twice", 90, line=18))] * 2,
    ]


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows and add all :data:`CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns from :func:`table` come first and that the extra columns are unchanged."""
    assert result.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert set(result.first()[2 : 2 + len(CONFLICTING_COLUMNS)]) == {"extra"}


def read_input_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as a list of tuples."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def query_documents(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            os.path.join(data_dir, "documents.parquet")
        ).create_view("documents")
        return connection.sql(sql).to_arrow_table()


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


def reference_token_ids(text: str | None, file: str | None = None) -> list[int]:
    """Encode ``text`` directly with the ``tokenizers`` library and append the EOS token id."""
    return [
        *_tokenizer(file or default_tokenizer_file())
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Unpack a binary value into a list of token ids."""
    return np.frombuffer(packed_ids, ID_TYPE).tolist()
