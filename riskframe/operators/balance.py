"""Train/holdout splitting, class counts and class weights for labelled data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from riskframe.functions.columns import quoted
from riskframe.operators.profile import value_counts
from riskframe.schema import KEY, LABEL

SPLIT = "split_name"
TRAIN = "train"
HOLDOUT = "holdout"
WEIGHT = "class_weight"
TRAIN_SHARE = 0.80


def is_training_sql(train_share: float = TRAIN_SHARE, key: str = KEY) -> str:
    """Return a SQL predicate that selects training rows by the MD5 hash of their key.

    Unlike a random split, this is deterministic across partitionings and task retries, and duplicate
    payments cannot leak between splits. ``train_share`` is rounded to a whole percent.
    """
    if not 0 < train_share <= 1:
        raise ValueError("The training share must be above 0 and at most 1")
    return f"bigint(conv(substring(md5(string({quoted(key)})), 1, 8), 16, 10)) % 100 < {round(100 * train_share)}"


def with_split(df: DataFrame, train_condition: str = is_training_sql()) -> DataFrame:
    """Add ``split_name``, assigning each row to train or holdout based on a SQL predicate."""
    return df.withColumn(SPLIT, expr(f"if({train_condition}, '{TRAIN}', '{HOLDOUT}')"))


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, the only rows that may be used for fitting."""
    return df.filter(col(SPLIT) == TRAIN)


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the holdout split, which is reserved for model evaluation."""
    return df.filter(col(SPLIT) == HOLDOUT)


@dataclass(frozen=True)
class ClassSizes:
    """Training row counts per class."""

    legit: int
    fraud: int

    @classmethod
    def count(cls, df: DataFrame) -> ClassSizes:
        """Count the labelled rows in each class."""
        return cls(
            *df.agg(count_if(col(LABEL) != 1), count_if(col(LABEL) == 1)).first()
        )

    @property
    def total(self) -> int:
        """Total number of training rows."""
        return self.legit + self.fraud

    @property
    def weights(self) -> tuple[float, float]:
        """Balanced ``(legit, fraud)`` weights that give each class half the total; both 1 if either class is empty."""
        if not (self.legit and self.fraud):
            return 1.0, 1.0
        return self.total / (2 * self.legit), self.total / (2 * self.fraud)


def with_class_weights(df: DataFrame, class_sizes: ClassSizes) -> DataFrame:
    """Add ``class_weight`` to a DataFrame with assigned splits. The weight is null for holdout rows."""
    legit_weight, fraud_weight = class_sizes.weights
    weight = when(col(LABEL) == 1, fraud_weight).otherwise(legit_weight)
    return df.withColumn(WEIGHT, when(col(SPLIT) == TRAIN, weight))


def split_balance(df: DataFrame) -> DataFrame:
    """Return class counts and fraud rate, always with one row per split and one for ``all``."""

    def count_split(name: str, in_split: Column) -> Column:
        fraud_rows = count_if(in_split & (col(LABEL) == 1))
        return struct(
            lit(name).alias(SPLIT),
            count_if(in_split).alias("total_rows"),
            fraud_rows.alias("fraud_rows"),
        )

    splits = [count_split(name, col(SPLIT) == name) for name in (TRAIN, HOLDOUT)] + [
        count_split("all", lit(True))
    ]
    counts = df.agg(array(*splits).alias("sides")).select(inline("sides"))
    return counts.withColumns(
        {
            "legit_rows": col("total_rows") - col("fraud_rows"),
            "fraud_rate": try_divide("fraud_rows", "total_rows"),
        }
    )


def balance_by_value(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Return the class balance for each distinct ``value`` of each column, including null.

    ``share_of_fraud`` is the value's fraction of all fraud rows, and ``lift`` is its fraud rate divided by
    the overall rate. Both are null if the table has no fraud.
    """
    fraud_rows = count_if(col(LABEL) == 1).alias("fraud_rows")
    counts = value_counts(
        df,
        columns,
        value_type,
        carry=[LABEL],
        aggregates=[fraud_rows],
        count_nulls=True,
    )
    totals = df.agg(struct(F.count("*").alias("row_count"), fraud_rows)).scalar()
    fraud_rate = col("fraud_rows") / col("row_count")
    return counts.withColumn("table", totals).select(
        *counts.columns,
        fraud_rate.alias("fraud_rate"),
        try_divide("fraud_rows", "table.fraud_rows").alias("share_of_fraud"),
        try_divide(fraud_rate, try_divide("table.fraud_rows", "table.row_count")).alias(
            "lift"
        ),
    )
