"""Edge-case tests for engineered features, using hand-computed expected values."""

from __future__ import annotations

import math

from riskframe.functions.features import (
    ACTIVITY_FEATURES,
    AMOUNT_FEATURES,
    EMAIL_CARD_FEATURES,
    TIME_FEATURES,
)
from riskframe.operators.cleaning import add_features
from riskframe.operators.frames import create_small_dataframe
from tests.support import assert_rows_equal


def assert_features(spark, schema, features, cases):
    df = create_small_dataframe(spark, [inputs for inputs, _ in cases], schema)
    assert_rows_equal(
        add_features(df).select(*df.columns, *features),
        [inputs + expected for inputs, expected in cases],
    )


def test_time_features_truncate_toward_zero(spark):
    cases = [
        ((None,), (None, None, 0)),
        ((-10.0,), (0, 0, 0)),
        ((-90_000.0,), (-1, -1, 0)),
        ((-432_000.0,), (0, -5, 0)),
        ((3_599.9,), (0, 0, 0)),
        ((86_399.0,), (23, 0, 0)),
        ((432_000.0,), (0, 5, 1)),
        ((604_800.0,), (0, 7, 0)),
        ((86_400.0 * 2**31,), (0, None, 0)),
    ]
    assert_features(spark, "transaction_dt double", TIME_FEATURES, cases)


def test_handles_edge_case_amounts_and_card_codes(spark):
    cases = [
        ((None, "3"), (None, 0, None)),
        ((math.nan, "3"), (None, 0, None)),
        ((math.nan, None), (None, 0, 0.0)),
        ((-1.0, "1"), (None, 0, -0.5)),
        ((0.0, "-1"), (0.0, 0, 0.0)),
        ((500.0, "0"), (math.log(501), 0, 0.0)),
        ((500.5, "abc"), (math.log(501.5), 1, 0.0)),
    ]
    assert_features(
        spark, "transaction_amt double, card1 string", AMOUNT_FEATURES, cases
    )


def test_email_domains_and_card_types_use_exact_matching(spark):
    cases = [
        ((None, None, None), (0, 0, 1, 1)),
        (("Unknown", "Unknown", "Unknown"), (1, 0, 1, 1)),
        (("", "", "unknown"), (1, 0, 0, 0)),
        (("a1.test", "A1.test", ""), (0, 1, 0, 0)),
        (("a٣.test", None, "debit"), (0, 0, 0, 0)),
    ]
    assert_features(
        spark,
        "p_emaildomain string, r_emaildomain string, card6 string",
        EMAIL_CARD_FEATURES,
        cases,
    )


def test_missing_columns_default_to_zero_but_nulls_do_not(spark):
    cases = [
        ((2.0, -4.0), (2.0, 0.0)),
        ((None, 3.0), (None, 3.0)),
        ((math.nan, math.nan), (None, 0.0)),
    ]
    assert_features(spark, "c1 double, d1 double", ACTIVITY_FEATURES, cases)
