"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskframe.schema import (
    CATEGORICAL_COLUMNS,
    IDENTITY_TYPES,
    TEST_TRANSACTION_TYPES,
    TRAIN_TRANSACTION_TYPES,
)

TRAIN_JOINED = (
    "(SELECT * FROM train_transaction LEFT JOIN train_identity USING (transaction_id))"
)
TEST_JOINED = (
    "(SELECT * FROM test_transaction LEFT JOIN test_identity USING (transaction_id))"
)
TRAIN_JOINED_TYPES = TRAIN_TRANSACTION_TYPES | IDENTITY_TYPES
TEST_JOINED_TYPES = TEST_TRANSACTION_TYPES | IDENTITY_TYPES

SPLIT_NAME = "if(('0x' || md5(transaction_id::VARCHAR)[:8])::UBIGINT % 100 < 80, 'train', 'holdout')"
PREDICTION_LABEL = "if(probability > 0.5, 'Fraud', 'Legitimate')"


def numeric_column_names(schema: Mapping[str, str], *exclude: str) -> list[str]:
    """Return the names of the numeric columns, except those in ``exclude``."""
    return [
        name
        for name, data_type in schema.items()
        if data_type != "string" and name not in exclude
    ]


def text_column_names(schema: Mapping[str, str]) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in schema.items() if data_type == "string"]


def number(column: str) -> str:
    """Build an expression that casts a column to double and converts NaN to null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def name_list(names: Iterable[str]) -> str:
    """Format names as a SQL list of string literals."""
    return "[" + ", ".join(f"'{name}'" for name in names) + "]"


def value_list(columns: Iterable[str], data_type: str) -> str:
    """Build a SQL list of the given columns, each cast to ``data_type``."""
    return "[" + ", ".join(f"{name}::{data_type}" for name in columns) + "]"


def cells(source: str, columns: Iterable[str], data_type: str, *id_columns: str) -> str:
    """Build an unpivot subquery returning ``id_columns``, ``column_no`` (1-based), ``column_name`` and ``value``."""
    columns = list(columns)
    return f"""(
    SELECT {"".join(f"{name}, " for name in id_columns)}unnest(range(1, {len(columns) + 1})) AS column_no,
           unnest({name_list(columns)}) AS column_name, unnest({value_list(columns, data_type)}) AS value
    FROM {source})"""


def catalog_subquery(schema: Mapping[str, str]) -> str:
    """Build a subquery with one row per column: ``column_no`` (1-based), ``column_name`` and ``data_type``."""
    return f"""(
    SELECT unnest(range(1, {len(schema) + 1}))::INT AS column_no, unnest({name_list(schema)}) AS column_name,
           unnest({name_list(schema.values())}) AS data_type)"""


def column_stats(source: str, schema: Mapping[str, str]) -> str:
    """Build a subquery with each column's catalog entry, null count and summary statistics."""
    null_count_exprs = ", ".join(f"count(*) - count({name})" for name in schema)
    return f"""(
    SELECT * FROM {catalog_subquery(schema)}
    JOIN (SELECT unnest({name_list(schema)}) AS column_name, count(*) AS row_count, unnest([{null_count_exprs}]) AS null_count
          FROM {source}) USING (column_name)
    LEFT JOIN (SELECT column_name, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
                      min(value) AS min_value, max(value) AS max_value
               FROM {cells(source, numeric_column_names(schema), "DOUBLE")} WHERE NOT isnan(value) GROUP BY ALL)
         USING (column_name))"""


def features(source: str) -> str:
    """Build a subquery that adds the twelve engineered features. ``source`` must have all their input columns."""
    amount = number("transaction_amt")
    day = "TRY_CAST(trunc(transaction_dt / 86400) AS INT)"
    return f"""(
    SELECT *,
           (trunc(transaction_dt / 3600) % 24)::INT AS transaction_hour,
           {day} AS transaction_day,
           if({day} > 0 AND {day} % 7 IN (5, 6), 1, 0) AS is_weekend,
           CASE WHEN {amount} > -1 THEN ln(1 + {amount}) END AS amt_log,
           if({amount} > 500, 1, 0) AS high_amount,
           CASE WHEN card1 > 0 THEN {amount} / (card1::DOUBLE + 1) ELSE 0 END AS amt_to_card1_ratio,
           if(p_emaildomain = r_emaildomain, 1, 0) AS email_match,
           if(regexp_matches(p_emaildomain, '[0-9]'), 1, 0) AS p_email_has_digit,
           if(p_emaildomain IS NULL OR p_emaildomain = 'Unknown', 1, 0) AS p_email_unknown,
           if(card6 IS NULL OR card6 = 'Unknown', 1, 0) AS card_type_unknown,
           {" + ".join(number(f"c{n}") for n in range(1, 10))} AS c_sum,
           greatest({", ".join(number(f"d{n}") for n in (1, 2, 4, 10, 15))}) AS d_max
    FROM {source})"""


def fill_nulls_with_unknown(source: str, columns: Iterable[str]) -> str:
    """Build a subquery that replaces nulls with ``'Unknown'`` in the given columns."""
    fill_exprs = ", ".join(f"coalesce({name}, 'Unknown') AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {source})"


def unpivot_categories(source: str, *id_columns: str) -> str:
    """Unpivot the categorical columns with :func:`cells` into ``category``, filling nulls with ``'Unknown'``."""
    unpivoted = cells(source, CATEGORICAL_COLUMNS, "VARCHAR", *id_columns)
    return f"(SELECT * EXCLUDE (value), coalesce(value, 'Unknown') AS category FROM {unpivoted})"


def vocabulary(source: str) -> str:
    """Build a subquery that indexes each categorical column's categories by descending frequency."""
    return f"""(
    SELECT column_no, column_name, category, count(*) AS row_count,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_no
    FROM {unpivot_categories(source)} GROUP BY column_no, column_name, category)"""


def with_row_number(source: str) -> str:
    """Build a subquery that adds ``row_no`` to each row. Use it in a materialised CTE to keep the numbering stable."""
    return f"(SELECT row_number() OVER () AS row_no, * FROM {source})"


_SAMPLE_ORDER = ", ".join(f"{name} NULLS FIRST" for name in IDENTITY_TYPES)

# CTEs that order the unlabelled payments and unpivot the first row's numeric and string values as a template.
TEMPLATE_CTES = f"""
samples AS (SELECT (row_number() OVER (ORDER BY {_SAMPLE_ORDER}))::INT AS sample_no, * FROM {TEST_JOINED}),
template AS MATERIALIZED (SELECT * FROM samples WHERE sample_no = 1),
template_numbers AS (
    SELECT column_name AS feature, {number("value")} AS template_number
    FROM {cells("template", numeric_column_names(TEST_JOINED_TYPES), "DOUBLE")}),
template_texts AS (
    SELECT column_name AS feature, value AS template_text
    FROM {cells("template", text_column_names(TEST_JOINED_TYPES), "VARCHAR")})"""

FEATURE_NAMES = (
    "transaction_hour, transaction_day, is_weekend, amt_log, high_amount, amt_to_card1_ratio, "
    "email_match, p_email_has_digit, p_email_unknown, card_type_unknown, c_sum, d_max"
)

# CTE that classifies each model input as categorical, engineered or numeric.
INPUTS_CTE = f"""
inputs AS (
    SELECT input_no, regexp_replace(input_name, '_idx$', '') AS feature,
           CASE WHEN suffix(input_name, '_idx') THEN 'categorical'
                WHEN input_name IN {name_list(FEATURE_NAMES.split(", "))} THEN 'engineered'
                ELSE 'numeric' END AS kind
    FROM model_inputs)"""

# The template and input CTEs, plus ``input_defaults`` (model inputs with their default values).
INPUT_DEFAULTS_CTES = f"""{TEMPLATE_CTES}, {INPUTS_CTE},
input_defaults AS (
    SELECT input_no, feature, kind,
           CASE kind WHEN 'numeric' THEN coalesce(template_number, 0) END AS default_number,
           CASE kind WHEN 'categorical' THEN coalesce(template_text, 'Unknown') END AS default_text
    FROM inputs LEFT JOIN template_numbers USING (feature) LEFT JOIN template_texts USING (feature))"""

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def parsed_number(text: str) -> str:
    """Build an expression that parses a decimal string as a double, or yields null if it is invalid or non-finite."""
    cast_expr = f"TRY_CAST({text} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END)"
