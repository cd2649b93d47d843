"""Feature engineering jobs for payment data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.execution import run_concurrently
from riskframe.functions.features import (
    ACTIVITY_FEATURES,
    AMOUNT_FEATURES,
    EMAIL_CARD_FEATURES,
    FEATURES,
    SOURCES,
    TIME_FEATURES,
)
from riskframe.operators.cards import (
    CARD,
    card_baselines,
    compare_with_baselines,
    recent_activity,
)
from riskframe.operators.cleaning import add_features, fill_text
from riskframe.operators.frames import union_named_tables
from riskframe.operators.skew import plan_salt_counts
from riskframe.schema import DATASETS, KEY, TIME
from riskframe.sources.folders import job_folder
from riskframe.sources.tables import read_table, write_table

__all__ = [
    "feat_time",
    "feat_amount",
    "feat_email_card",
    "feat_count_recency",
    "feature_table",
    "card_spending_baseline",
    "card_velocity",
]


def _read_feature_sources(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    payments = read_table(spark, data_dir, f"{dataset}_transaction")
    return payments.select(KEY, *(name for name in payments.columns if name in SOURCES))


def feat_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour, day number and weekend flag for each labelled payment.

    Time is an offset in seconds, not a calendar timestamp, so the weekend is the last two days of every seven.
    Negative offsets truncate toward zero. A null offset has a null hour and day and is not flagged as a weekend.
    """
    return add_features(_read_feature_sources(spark, data_dir)).select(
        KEY, TIME, *TIME_FEATURES
    )


def feat_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log amount, high-amount flag and amount-to-card-code ratio for each labelled payment.

    Amounts above 500 are flagged as high, and NaN is treated as missing. The ratio is 0 unless the card code
    is positive.
    """
    return add_features(_read_feature_sources(spark, data_dir)).select(
        KEY, *AMOUNT_FEATURES
    )


def feat_email_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the email-domain and card-type flags without filling nulls, so two null domains do not match.

    String comparisons are exact, only ASCII digits count as digits, and the flags are never null.
    """
    return add_features(_read_feature_sources(spark, data_dir)).select(
        KEY, *EMAIL_CARD_FEATURES
    )


def feat_count_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total activity count and maximum day delta for each labelled payment.

    ``c_sum`` covers c1 to c9 and requires all values to be present; ``d_max`` covers d1, d2, d4, d10 and d15
    and requires at least one. A column absent from the input schema is treated as 0.
    """
    return add_features(_read_feature_sources(spark, data_dir)).select(
        KEY, *ACTIVITY_FEATURES
    )


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all twelve features for labelled and unlabelled payments to ``features``, partitioned by dataset.

    Null strings are filled first, as in training, so two null email domains match. Numeric columns are not
    imputed.
    """
    payments = union_named_tables(
        {
            dataset: _read_feature_sources(spark, data_dir, dataset)
            for dataset in DATASETS
        },
        "dataset",
    )
    features = add_features(fill_text(payments)).select("dataset", KEY, *FEATURES)
    return write_table(
        features,
        job_folder(spark, output_dir, "feature_table"),
        "features",
        ["dataset"],
    )


def card_spending_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each card's median training amount to ``card_baselines`` and compare test payments against it.

    An amount far above a card's usual spend is a common fraud signal. Baselines are computed only for
    positive card codes, and the ratio is null unless the baseline is positive.
    """
    job_dir = job_folder(spark, output_dir, "card_spending_baseline")
    payments = read_table(spark, data_dir, "test_transaction")

    def write_baselines() -> DataFrame:
        return write_table(
            card_baselines(read_table(spark, data_dir, "train_transaction")),
            job_dir,
            "card_baselines",
        )

    return compare_with_baselines(
        payments,
        *run_concurrently(
            spark, [write_baselines, partial(plan_salt_counts, payments, CARD)]
        ),
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each card's payments over trailing one-hour and one-day windows to detect bursts on stolen cards.

    Returns one row per positive card code and second in the unlabelled payments. Duplicate payments count
    once. Each window includes the current second and excludes the one exactly an hour or a day earlier.
    """
    return recent_activity(read_table(spark, data_dir, "test_transaction"))
