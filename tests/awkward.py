"""Small test tables that cover edge cases. All payments, requests and files are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from riskframe.schema import IDENTITY_TYPES, TRAIN_TRANSACTION_TYPES

START = datetime(2025, 6, 29, 23, 0)

TEXTS = [
    *(
        None,
        "",
        " ",
        "Unknown",
        "unknown",
        "NaN",
        "NA",
        "a.test",
        "a1.test",
        "A.test",
        " a.test",
        "b.test",
    ),
    *(
        "café",
        "café",
        "mail٣.test",
        "￿",
        "\U0001f319",
        "it's",
        'say "hi", \\ ${x}',
        "two\nlines",
    ),
]
DOUBLES = [
    None,
    math.nan,
    0.0,
    -0.0,
    -1.0,
    -2.5,
    1.0,
    2.0,
    3.0,
    500.0,
    500.01,
    1e-7,
    123456.789,
]
TIMES = [
    None,
    -(2**31),
    -90000,
    -10,
    0,
    3599,
    3600,
    86399,
    86400,
    432000,
    518400,
    604800,
    2**31 - 1,
]
CARDS = [None, -1, 0, 1, 7, 7, 7, 8, 2**40]
PROBABILITIES = [
    None,
    0.0,
    1.0,
    0.25,
    0.5,
    0.75,
    0.50004,
    0.03125,
    0.07,
    0.29,
    0.57,
    0.58,
    math.nextafter(0.5, 1),
]


def _make_payments(rng: random.Random, keys: range) -> list[dict]:
    values_by_type = {"string": TEXTS, "double": DOUBLES, "int": TIMES, "bigint": CARDS}
    rows = []
    for key in keys:
        row = {
            name: rng.choice(values_by_type[dtype])
            for name, dtype in TRAIN_TRANSACTION_TYPES.items()
        }
        row |= {"transaction_id": key, "is_fraud": int(rng.random() < 0.3)}
        # Columns that are all null, all NaN, constant, mostly null, or have more categories than the trees have bins.
        row |= {
            "v1": None,
            "v2": math.nan,
            "v3": 0.1,
            "m9": None,
            "m8": "T",
            "p_emaildomain": f"m{key % 211}.test",
        }
        row |= (
            dict.fromkeys(("c3", "d10", "r_emaildomain", "dist2")) if key % 10 else {}
        )
        rows.append(row)
    return rows + [rows[0]] + [rows[1]] * (len(rows) // 2)


def _make_identities(rng: random.Random, keys: range) -> list[dict]:
    rows = [
        {
            name: rng.choice(TEXTS if dtype == "string" else DOUBLES)
            for name, dtype in IDENTITY_TYPES.items()
        }
        | {"transaction_id": key}
        for key in [*keys[::2], *keys[:6], keys[0], keys[-1] + 1]
    ]
    # Rows that differ only by which column is null, by null vs. NaN, or by null vs. empty string.
    near_duplicates = [
        {"id_01": 1.0},
        {"id_02": 1.0},
        {},
        {},
        {"id_01": math.nan},
        {"id_01": math.nan},
        {"id_12": ""},
    ]
    return (
        rows
        + rows[3:6]
        + [{"transaction_id": keys[7]} | values for values in near_duplicates]
    )


def _make_requests(rng: random.Random) -> list[dict]:
    values_by_field = {
        "transaction_amt": [12.5, 500, 500.01, "7.25", "1e2", 0.001] * 4
        + [0, -3, None, "12,50", True],
        "transaction_dt": [0, 7.0, "86400", 432000, 2**40] * 4
        + [-1, 7.5, None, "soon"],
        "transaction_id": [5, 6.0, -9, 6.5, None, "x"],
        "card1": [None, 0, -1, 7, "8", 2.5] * 4 + ["abc", [1]],
        "card4": TEXTS + [9],
        **dict.fromkeys(
            (
                "product_cd",
                "p_emaildomain",
                "r_emaildomain",
                "card6",
                "product-cd",
                "Card6",
            ),
            TEXTS,
        ),
        **dict.fromkeys(
            ("id-01", "id_01", "c1", "addr1"), [None, 1, -2.5, "3", "NA", {"a": [1]}]
        ),
        **dict.fromkeys(("id-31", "id_31"), [None, "", "x", 9, 65.5, False]),
    }

    def make_record() -> dict:
        return {
            key: rng.choice(options)
            for key, options in rng.sample(
                sorted(values_by_field.items()), rng.randrange(12)
            )
        }

    bodies = [
        json.dumps(
            [make_record() for _ in range(rng.randrange(4))],
            indent=rng.choice([None, 1]),
        )
        for _ in range(150)
    ]
    bodies += [
        None,
        "",
        "[",
        "{}",
        "[1]",
        "[null]",
        '[{"transaction_amt": -1, "transaction_amt": 2, "x": 1, "x": 2}]',
    ]
    rows = [
        {
            "request_id": request_id,
            "received_at": START + timedelta(minutes=rng.randrange(3000)),
            "request_body": body,
        }
        for request_id, body in enumerate(bodies)
    ]
    return rows + rows[::9] + [rows[1]] * 80


def _make_uploads(rng: random.Random) -> dict[str, list[dict]]:
    headers = [
        "transaction_id,transaction_amt,transaction_dt,card1,c1,d4,p_emaildomain,r_emaildomain,card6",
        'transaction-amt,transaction-dt,id-01,id-31,"note, internal", card1,Card6,',
        "product_cd,c2",
        "transaction_id,id-01,id_01",
        "transaction_id,never_filled",
        "whole,long,decimal,flag,day,bad_day,blank",
    ]
    cells = [
        "",
        '""',
        " ",
        "3",
        "3.0",
        " 7 ",
        "+5",
        "-1",
        "0",
        "1e3",
        ".5",
        "5.",
        "1e18",
        "1e999",
        "NA",
        "nan",
        "1d",
    ]
    cells += [
        '"12,50"',
        '"a ""b"""',
        "back\\",
        "9223372036854775808",
        "Unknown",
        "a1.test",
        "٣",
        "-90000.5",
    ]
    lines = []
    for upload_id, num_lines in ((0, 120), (1, 200), (2, 5), (3, 3), (99, 2)):
        num_columns = {0: 9, 1: 8}.get(upload_id, 2)
        for line_no in rng.sample(range(1, 400_000), num_lines):
            text = ",".join(
                rng.choices(cells, k=num_columns + rng.choice([0] * 8 + [-1, 2]))
            )
            lines.append((upload_id, line_no, rng.choice([text] * 12 + ["", "  "])))
    lines += [(5, 1, "2147483647,2147483648,1,TRUE,2024-02-29,2023-02-29,")]
    lines += [(5, 2, " -3 ,4,1.2e3, false ,2025-01-01 ,,")]
    return {
        "upload_files": [
            {"upload_id": i, "uploaded_at": START, "header_line": header}
            for i, header in enumerate(headers)
        ],
        "upload_lines": [
            dict(zip(("upload_id", "line_no", "line_text"), line)) for line in lines
        ],
    }


def _make_scored_row(rng: random.Random) -> dict:
    return {
        "transaction_id": rng.choice(
            [1, rng.randrange(60), rng.randrange(-4, 4) << 30]
        ),
        "transaction_amt": rng.choice(DOUBLES),
        "product_cd": rng.choice(TEXTS[:6]),
        "probability": rng.choice([*PROBABILITIES, *(rng.random() for _ in range(6))]),
    }


def _make_holdout_scores(rng: random.Random) -> list[dict]:
    models = [
        ("20250101_000000", name, [0, 0, 1, None])
        for name in (
            "GBT",
            "Random Forest (tuned)",
            "random forest",
            "Logistic Regression",
            "A Random Forest",
        )
    ]
    models += [
        ("20250202_000000", "GBT", [0]),
        ("20250202_000000", "Alpha", [1]),
        ("unlabelled", "GBT", [None]),
    ]
    models += [("", "", [0, 1])]
    return [
        _make_scored_row(rng)
        | {
            "run_id": run_id,
            "model_name": name,
            "is_fraud": rng.choice(labels),
            "device_type": rng.choice(TEXTS[:4]),
        }
        for run_id, name, labels in models
        for _ in range(71)
    ]


def _make_served_scores(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=3),
    ]
    rows = []
    for score_id in range(400):
        scored_at = START + timedelta(hours=rng.randrange(40))
        timestamps = {
            "scored_at": scored_at,
            "logged_at": scored_at + rng.choice(delays),
        }
        rows.append(
            _make_scored_row(rng)
            | timestamps
            | {"score_id": score_id, "batch_id": rng.choice([0, rng.randrange(70)])}
        )
    return rows + rows[::7] + [rows[2]] * 200


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all ten tables deterministically."""
    rng = random.Random(7)
    train_keys = range(-20, 240)
    test_keys = range(2**40, 2**40 + 70_000, 1_000)
    inputs = [
        "transaction_amt",
        "card1",
        "id_01",
        "id-01",
        "C1",
        "addr1",
        "nowhere",
        "card4",
        "amt_log",
        "c_sum_idx",
    ]
    inputs += [
        "product_cd_idx",
        "id_31_idx",
        "card4_idx",
        "c1_idx",
        " card1",
        "it's ${x}",
    ]
    return {
        "train_transaction": _make_payments(rng, train_keys),
        "train_identity": _make_identities(rng, train_keys),
        "test_transaction": [
            row | {"m8": row["m7"]} for row in _make_payments(rng, test_keys)
        ],
        "test_identity": _make_identities(rng, test_keys),
        "score_requests": _make_requests(rng),
        "model_inputs": [
            {"input_no": 100 - 3 * i, "input_name": name}
            for i, name in enumerate(inputs)
        ],
        "holdout_scores": _make_holdout_scores(rng),
        "served_scores": _make_served_scores(rng),
        **_make_uploads(rng),
    }
