"""Map a fraud probability to the client-facing decision, label and risk band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, floor, least, lit, when

# Decision threshold, class labels, display precision and risk band thresholds.
FRAUD_THRESHOLD = 0.5
FRAUD = "Fraud"
LEGITIMATE = "Legitimate"
DISPLAY_DECIMALS = 4
MEDIUM_RISK_THRESHOLD = 0.25
HIGH_RISK_THRESHOLD = 0.75

PROBABILITY_BINS = 10


def probability_or_zero(probability_col: str = "probability") -> Column:
    """Return the probability, treating null as 0."""
    return coalesce(probability_col, lit(0.0))


def is_flagged(probability_col: str = "probability") -> Column:
    """Check whether the probability is strictly above the fraud threshold. Null input returns null."""
    return col(probability_col) > FRAUD_THRESHOLD


def prediction(probability_col: str = "probability") -> Column:
    """Return 1 for a flagged row and 0 otherwise."""
    return when(is_flagged(probability_col), 1).otherwise(0)


def prediction_label(probability_col: str = "probability") -> Column:
    """Return the predicted class label, ``Fraud`` or ``Legitimate``."""
    return when(is_flagged(probability_col), FRAUD).otherwise(LEGITIMATE)


def round_probability(probability_col: str = "probability") -> Column:
    """Round the probability half-even to four decimals for display. Use the unrounded value for decisions."""
    return bround(probability_or_zero(probability_col), DISPLAY_DECIMALS)


def risk_band(probability_col: str = "probability") -> Column:
    """Bucket the probability as ``low``, ``medium`` or ``high``. Lower bounds are inclusive."""
    risk = probability_or_zero(probability_col)
    return (
        when(risk < MEDIUM_RISK_THRESHOLD, "low")
        .when(risk < HIGH_RISK_THRESHOLD, "medium")
        .otherwise("high")
    )


def probability_bin(probability_col: str = "probability") -> Column:
    """Return the probability's equal-width bin index, from 0 to 9. The last bin includes 1.0."""
    bin_index = floor(probability_or_zero(probability_col) * PROBABILITY_BINS)
    return least(bin_index, lit(PROBABILITY_BINS - 1)).cast("int")
