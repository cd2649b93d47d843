"""Tests for aligning synthetic payments to multiple fitted ``Preparation`` objects at once."""

from __future__ import annotations

import pytest

from riskframe.operators.identity import Payments
from riskframe.operators.preparation import Preparation, align_to_preparations
from tests.support import assert_rows_equal

MEDIANS = {"a": 1.0, "b": 2.0, "fact": 3.0}


@pytest.mark.parametrize(
    ("other", "arrays", "wanted"),
    [
        (MEDIANS, 1, [[1.0, 2.0, 9.0], [7.0, 8.0, 3.0]]),
        ({"a": 4.0, "b": 2.0, "fact": 6.0}, 1, [[4.0, 2.0, 9.0], [7.0, 8.0, 6.0]]),
        ({"b": 5.0}, 2, [[5.0], [8.0]]),
    ],
)
def test_identical_column_sets_share_one_array_in_join(
    spark, monkeypatch, other, arrays, wanted
):
    original_join = Payments._with_identities
    join_input_types = []

    def join_spy(payments, df, *args):
        join_input_types.extend(dtype for _, dtype in df.dtypes)
        return original_join(payments, df, *args)

    monkeypatch.setattr(Payments, "_with_identities", join_spy)
    transactions = spark.range(2).selectExpr(
        "id transaction_id", "if(id = 1, 7, null) a", "if(id = 1, 8, double('NaN')) b"
    )
    payments = Payments(
        transactions, spark.range(1).selectExpr("id transaction_id", "9D fact")
    )
    preparations = {
        "own": Preparation(MEDIANS, {}, []),
        "other": Preparation(other, {}, []),
    }
    aligned_df = align_to_preparations(payments, preparations, ["transaction_id"])
    numeric_df = aligned_df.selectExpr(
        "transaction_id", "own.numbers as own", "other.numbers as other"
    )
    assert_rows_equal(
        numeric_df, [(0, [1.0, 2.0, 9.0], wanted[0]), (1, [7.0, 8.0, 3.0], wanted[1])]
    )
    assert join_input_types.count("array<double>") == arrays
