"""The twelve row-level features shared by training and every scoring path.

Arguments are column names or other SQL expressions, so the features work on any table as well as on aligned rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.schema import AMOUNT, TIME, UNKNOWN

# Feature names, in feature vector order.
TIME_FEATURES = ("transaction_hour", "transaction_day", "is_weekend")
AMOUNT_FEATURES = ("amt_log", "high_amount", "amt_to_card1_ratio")
EMAIL_CARD_FEATURES = (
    "email_match",
    "p_email_has_digit",
    "p_email_unknown",
    "card_type_unknown",
)
ACTIVITY_FEATURES = ("c_sum", "d_max")
FEATURES = (*TIME_FEATURES, *AMOUNT_FEATURES, *EMAIL_CARD_FEATURES, *ACTIVITY_FEATURES)

# High-amount threshold, and the count and day-gap columns used by the activity features.
HIGH_AMOUNT_THRESHOLD = 500
COUNT_COLUMNS = ("c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8", "c9")
DAY_GAP_COLUMNS = ("d1", "d2", "d4", "d10", "d15")

NUMERIC_SOURCES = (AMOUNT, "card1", *COUNT_COLUMNS, *DAY_GAP_COLUMNS)
TEXT_SOURCES = ("p_emaildomain", "r_emaildomain", "card6")
SOURCES = (TIME, *NUMERIC_SOURCES, *TEXT_SOURCES)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _flag_sql(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _build_named_columns(names: Iterable[str], *expressions: str) -> dict[str, Column]:
    return dict(zip(names, map(F.expr, expressions), strict=True))


def is_weekend_sql(day: str) -> str:
    """Return an SQL predicate for the last two days of a week. Weeks start at day 0 and are not calendar-aligned."""
    return f"{day} % 7 >= 5"


def time_features(seconds: str) -> dict[str, Column]:
    """Derive the hour, day number and weekend flag from an offset in seconds, truncating toward zero."""
    hour = f"cast({seconds} / {SECONDS_PER_HOUR} % 24 as int)"
    day = f"try_cast({seconds} / {SECONDS_PER_DAY} as int)"
    return _build_named_columns(
        TIME_FEATURES, hour, day, _flag_sql(is_weekend_sql(day))
    )


def amount_features(amount: str, card: str) -> dict[str, Column]:
    """Build the log amount (null if amount <= -1), high-amount flag and amount-to-card ratio (0 unless card > 0)."""
    ratio = f"if({card} > 0, {amount} / ({card} + 1D), 0D)"
    return _build_named_columns(
        AMOUNT_FEATURES,
        f"log1p({amount})",
        _flag_sql(f"{amount} > {HIGH_AMOUNT_THRESHOLD}"),
        ratio,
    )


def email_card_features(
    purchaser_domain: str, recipient_domain: str, card_type: str
) -> dict[str, Column]:
    """Flag matching email domains, a digit in the purchaser domain, and an unknown purchaser domain or card type."""
    conditions = (
        f"{purchaser_domain} = {recipient_domain}",
        f"{purchaser_domain} rlike '[0-9]'",
        *(
            f"coalesce({expr}, '{UNKNOWN}') = '{UNKNOWN}'"
            for expr in (purchaser_domain, card_type)
        ),
    )
    return _build_named_columns(EMAIL_CARD_FEATURES, *map(_flag_sql, conditions))


def activity_features(
    counts: Iterable[str], day_gaps: Iterable[str]
) -> dict[str, Column]:
    """Build the sum of the counts (null if any is null) and the maximum day gap (null only if all are null)."""
    return _build_named_columns(
        ACTIVITY_FEATURES, " + ".join(counts), f"greatest({', '.join(day_gaps)})"
    )


def build_features(source_exprs: Mapping[str, str]) -> dict[str, Column]:
    """Build all features from a mapping of the available :data:`SOURCES` to SQL expressions.

    NaN is treated as null. A source missing from the mapping defaults to 0, or to ``UNKNOWN`` if it is a string.
    """

    def numeric_source_sql(name: str) -> str:
        return (
            f"nanvl(try_cast({source_exprs[name]} as double), null)"
            if name in source_exprs
            else "0D"
        )

    return {
        **time_features(numeric_source_sql(TIME)),
        **amount_features(numeric_source_sql(AMOUNT), numeric_source_sql("card1")),
        **email_card_features(
            *(source_exprs.get(name, f"'{UNKNOWN}'") for name in TEXT_SOURCES)
        ),
        **activity_features(
            map(numeric_source_sql, COUNT_COLUMNS),
            map(numeric_source_sql, DAY_GAP_COLUMNS),
        ),
    }


def build_features_from_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Build all features for a table with the given columns."""
    return build_features({name: name for name in columns if name in SOURCES})
