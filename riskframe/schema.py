"""Column names, types and roles for the payment tables."""

from __future__ import annotations

KEY = "transaction_id"
LABEL = "is_fraud"
TIME = "transaction_dt"
AMOUNT = "transaction_amt"
PRODUCT = "product_cd"

# Placeholder for missing categorical values.
UNKNOWN = "Unknown"

# First surrogate key assigned to records and uploaded lines that have no id.
FIRST_SURROGATE_ID = 1_000_000

# String columns used as categorical features, in feature vector order.
CATEGORICAL_COLUMNS = (
    "product_cd",
    "card4",
    "card6",
    *(f"m{n}" for n in range(1, 10)),
    "device_type",
    "p_emaildomain",
    "r_emaildomain",
    *(f"id_{n}" for n in (12, 15, 16, 23, 27, 28, 29, 31, 35, 36, 37, 38)),
)

TRAIN_TRANSACTION_TYPES = {
    KEY: "bigint",
    LABEL: "int",
    TIME: "int",
    AMOUNT: "double",
    "product_cd": "string",
    "card1": "bigint",
    "card2": "double",
    "card3": "double",
    "card4": "string",
    "card5": "double",
    "card6": "string",
    "addr1": "double",
    "addr2": "double",
    "dist1": "double",
    "dist2": "double",
    "p_emaildomain": "string",
    "r_emaildomain": "string",
    **{f"c{n}": "double" for n in range(1, 15)},
    **{f"d{n}": "double" for n in range(1, 16)},
    **{f"m{n}": "string" for n in range(1, 10)},
    **{f"v{n}": "double" for n in range(1, 340)},
}

TEST_TRANSACTION_TYPES = {
    name: dtype for name, dtype in TRAIN_TRANSACTION_TYPES.items() if name != LABEL
}

_STRING_IDENTITY_FIELD_NUMBERS = (
    12,
    15,
    16,
    23,
    27,
    28,
    29,
    30,
    31,
    33,
    34,
    35,
    36,
    37,
    38,
)

IDENTITY_TYPES = {
    KEY: "bigint",
    **{
        f"id_{n:02d}": "string" if n in _STRING_IDENTITY_FIELD_NUMBERS else "double"
        for n in range(1, 39)
    },
    "device_type": "string",
    "device_info": "string",
}

RAW_TABLES = {
    "train_transaction": TRAIN_TRANSACTION_TYPES,
    "train_identity": IDENTITY_TYPES,
    "test_transaction": TEST_TRANSACTION_TYPES,
    "test_identity": IDENTITY_TYPES,
}

# ``train`` holds labelled payments and ``test`` later, unlabelled ones. Each has a transaction and an identity table.
DATASETS = ("train", "test")
