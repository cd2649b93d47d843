"""Tests for number and CSV parsing, using Python's parsers as a reference. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql.functions import col, lit

from riskframe.functions.columns import count_true, literal
from riskframe.functions.csv_text import join_fields, split_fields
from riskframe.functions.numbers import parse_integer, parse_number, parse_whole_number
from riskframe.operators.frames import create_small_dataframe


def apply(spark, column_fn, texts):
    rows = (
        create_small_dataframe(spark, enumerate(texts), "no int, text string")
        .select("no", column_fn(col("text")))
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "3": 3.0,
        " -1.5e3 ": -1500.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "1.7e308": 1.7e308,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "NA",
        "nan",
        "NaN",
        "Infinity",
        "12,50",
        "1e999",
        "1d",
        "0x1p3",
    ]
    invalid_inputs += ["1 2", "7\n", "\t7", "٣"]
    assert apply(spark, parse_number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_whole_numbers_are_exact_to_64_bits(spark):
    cases = {
        "7": (7, 7),
        " +7 ": (7, 7),
        "7.0": (None, 7),
        "7e2": (None, 700),
        "-0.0": (None, 0),
        "7.5": (None, None),
        "1e-30": (None, None),
        "1e-400": (None, None),
        "7.0000000000000000001": (None, None),
        "1200e-2": (None, 12),
        "-.00000000000000000000005e23": (None, -5),
        "0e99999999999": (None, 0),
        "1e999999999": (None, None),
        "9007199254740993.0": (None, 9007199254740993),
        "9223372036854775807": (2**63 - 1, 2**63 - 1),
        "-9223372036854775808": (-(2**63), -(2**63)),
        "9223372036854775808": (None, None),
    }
    parsed = zip(
        apply(spark, parse_integer, cases), apply(spark, parse_whole_number, cases)
    )
    assert list(parsed) == list(cases.values())


def generate_random_csv_lines(count):
    rng = random.Random(3)
    for _ in range(count):
        fields = [
            "".join(rng.choices('a ,"\\é\U0001f319\n', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 7))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        yield fields, buffer.getvalue().removesuffix("\r\n")


def test_split_fields_round_trips_csv_writer_output(spark):
    fields, lines = zip(*generate_random_csv_lines(2_000))
    assert apply(spark, split_fields, lines) == list(fields)


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'see "thread", ' * 100_000
    assert apply(
        spark, split_fields, ['1,"' + long_field.replace('"', '""') + '",2']
    ) == [["1", long_field, "2"]]


def test_join_fields_pads_or_truncates_to_field_count(spark):
    fields, lines = zip(*generate_random_csv_lines(500))
    joined_lines = apply(
        spark, lambda line: join_fields(split_fields(line), lit(4)), lines
    )
    assert list(csv.reader(joined_lines)) == [(row + ["", ""])[:4] for row in fields]


def test_literal_preserves_special_characters(spark):
    texts = ["it's", "${spark.master}", "\\u0041", "`", "\x00", "\U0001f319", "", None]
    assert spark.range(1).select(literal(texts, "array<string>")).first()[0] == texts


def test_count_true_handles_thousands_of_conditions(spark):
    counts = (
        spark.range(3)
        .select(count_true(f"id > {n % 2}" for n in range(2_001)), count_true([]))
        .collect()
    )
    assert sorted(map(tuple, counts)) == [(0, 0), (1_001, 0), (2_001, 0)]
