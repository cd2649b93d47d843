"""DuckDB SQL equivalents of the ``uploads`` jobs."""

from riskframe.functions.features import NUMERIC_SOURCES, TEXT_SOURCES
from riskframe.plans.common_sql import (
    DECIMAL_PATTERN,
    FEATURE_NAMES,
    INPUT_DEFAULTS_CTES,
    INPUTS_CTE,
    TEMPLATE_CTES,
    features,
    number,
    parsed_number,
)

_INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"


def _split_csv_line(line_expr: str) -> str:
    return f"""list_transform(regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                              lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def _cell(name: str) -> str:
    return f"nullif(fields[list_position(column_names, {name})], '')"


def _number_or_zero(name: str, fallback_expr: str = "NULL") -> str:
    return f"coalesce({parsed_number(_cell(repr(name)))}, {fallback_expr}, 0)"


_SUPPLIED_ID = _cell("'transaction_id'")

# CTEs: parsed file ``headers``, all non-blank ``lines``, and ``readable`` lines whose header has no duplicate names.
_LINE_CTES = f"""
headers AS MATERIALIZED (
    SELECT *, list_unique(column_names) < len(column_names) AS name_clash
    FROM (SELECT upload_id, {_split_csv_line("replace(header_line, '-', '_')")} AS column_names FROM upload_files)),
lines AS (
    SELECT *, {_split_csv_line("line_text")} AS fields FROM upload_lines LEFT JOIN headers USING (upload_id)
    WHERE trim(line_text, ' ') != ''),
readable AS MATERIALIZED (
    SELECT *, NOT list_contains(column_names, 'transaction_id') AS is_surrogate,
           CASE WHEN is_surrogate THEN 999999 + row_number() OVER (PARTITION BY upload_id ORDER BY line_no)
                WHEN regexp_full_match({_SUPPLIED_ID}, {_INTEGER_PATTERN}) THEN TRY_CAST({_SUPPLIED_ID} AS BIGINT)
           END AS transaction_id
    FROM lines WHERE NOT name_clash)"""


def _line_inputs(inputs_table: str) -> str:
    """Build a subquery with one row per readable line and model input, with the raw field value as ``cell``."""
    return f"""(
    SELECT * EXCLUDE (fields, column_names), {_cell("feature")} AS cell
    FROM (SELECT upload_id, line_no, fields, column_names, unnest((SELECT list(i) FROM {inputs_table} i), recursive := true)
          FROM readable))"""


PARSE_UPLOADS_SQL = f"""
WITH {_LINE_CTES}
SELECT upload_id, line_no, column_no, column_names[column_no] AS column_name, nullif(fields[column_no], '') AS cell_text
FROM (SELECT *, generate_subscripts(column_names, 1)::INT AS column_no FROM readable)
"""

UPLOAD_HEADER_CHECK_SQL = f"""
WITH {_LINE_CTES}, {INPUTS_CTE},
expected AS (SELECT feature FROM inputs WHERE kind != 'engineered' UNION SELECT 'transaction_dt')
SELECT upload_id, column_names, name_clash, list_contains(column_names, 'transaction_id') AS has_id,
       list_sort(list_filter(wanted, lambda name: NOT list_contains(column_names, name))) AS missing_names,
       list_sort(list_filter(list_distinct(column_names),
                             lambda name: name != 'transaction_id' AND NOT list_contains(wanted, name))) AS extra_names
FROM (SELECT *, (SELECT list(feature) FROM expected) AS wanted FROM headers)
"""

INFER_UPLOAD_SCHEMA_SQL = f"""
WITH {_LINE_CTES},
seen AS (
    SELECT upload_id, column_no, count(*) AS cells,
           CASE WHEN bool_and(regexp_full_match(text, {_INTEGER_PATTERN}) AND TRY_CAST(text AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(regexp_full_match(text, {_INTEGER_PATTERN}) AND TRY_CAST(text AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, {DECIMAL_PATTERN})) THEN 'double'
                WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              AND TRY_CAST(text AS DATE) IS NOT NULL) THEN 'date' END AS fitting
    FROM (SELECT *, trim(cell_text, ' ') AS text FROM ({PARSE_UPLOADS_SQL}) WHERE cell_text IS NOT NULL) GROUP BY ALL)
SELECT upload_id, column_no, column_name, coalesce(cells, 0) AS value_count,
       coalesce(fitting, 'string') AS inferred_type,
       CASE WHEN fitting IS NULL THEN 'categorical' WHEN fitting IN ('int', 'bigint', 'double') THEN 'numeric'
            ELSE 'other' END AS column_role
FROM (SELECT upload_id, generate_subscripts(column_names, 1)::INT AS column_no, unnest(column_names) AS column_name
      FROM headers WHERE NOT name_clash)
LEFT JOIN seen USING (upload_id, column_no)
"""

SURROGATE_IDS_SQL = f"WITH {_LINE_CTES} SELECT upload_id, line_no, transaction_id, is_surrogate FROM readable"

QUARANTINE_UPLOAD_LINES_SQL = f"""
WITH {_LINE_CTES}
SELECT upload_id, line_no,
       CASE WHEN column_names IS NULL THEN 'no_file'
            WHEN name_clash THEN 'name_clash'
            WHEN len(fields) != len(column_names) THEN 'field_count'
            WHEN list_contains(column_names, 'transaction_amt') AND (amount > 0) IS NOT TRUE THEN 'bad_amount'
            WHEN list_contains(column_names, 'transaction_dt') AND (seconds >= 0 AND seconds % 1 = 0) IS NOT TRUE
                THEN 'bad_time' END AS reason,
       line_text
FROM (SELECT *, {parsed_number(_cell("'transaction_amt'"))} AS amount,
             {parsed_number(_cell("'transaction_dt'"))} AS seconds FROM lines)
WHERE reason IS NOT NULL
"""

ALIGN_UPLOADS_SQL = f"""
WITH {_LINE_CTES}, {INPUT_DEFAULTS_CTES},
lists AS (
    SELECT upload_id, line_no,
           list(coalesce({parsed_number("cell")}, if(feature = 'transaction_amt', 0, default_number)) ORDER BY input_no)
               FILTER (kind = 'numeric') AS numbers,
           list(coalesce(cell, 'Unknown') ORDER BY input_no) FILTER (kind = 'categorical') AS categories
    FROM {_line_inputs("input_defaults")} GROUP BY ALL)
SELECT upload_id, line_no, transaction_id, {_number_or_zero("transaction_dt")} AS transaction_dt,
       coalesce(numbers, []) AS numbers, coalesce(categories, []) AS categories
FROM readable LEFT JOIN lists USING (upload_id, line_no)
"""

UPLOAD_FILL_REPORT_SQL = f"""
WITH {_LINE_CTES}, {INPUTS_CTE},
states AS (
    SELECT input_no,
           CASE WHEN NOT list_contains(column_names, feature) THEN 'absent' WHEN cell IS NULL THEN 'empty'
                WHEN kind = 'numeric' AND {parsed_number("cell")} IS NULL THEN 'unusable' ELSE 'given' END AS state
    FROM {_line_inputs("inputs")} JOIN headers USING (upload_id))
SELECT input_no, feature, kind,
       count(*) FILTER (state = 'given') AS given_lines, count(*) FILTER (state = 'absent') AS absent_lines,
       count(*) FILTER (state = 'empty') AS empty_lines, count(*) FILTER (state = 'unusable') AS unusable_lines
FROM inputs LEFT JOIN states USING (input_no) WHERE kind != 'engineered' GROUP BY ALL
"""

_FILLED_COLUMNS = ", ".join(
    [
        f"{_number_or_zero(name)} AS {name}"
        for name in ("transaction_dt", "transaction_amt")
    ]
    + [
        f"{_number_or_zero(name, f'(SELECT {number(name)} FROM template)')} AS {name}"
        for name in NUMERIC_SOURCES
        if name != "transaction_amt"
    ]
    + [f"coalesce({_cell(repr(name))}, 'Unknown') AS {name}" for name in TEXT_SOURCES]
)

UPLOAD_FEATURES_SQL = f"""
WITH {_LINE_CTES}, {TEMPLATE_CTES}, settled AS MATERIALIZED (SELECT upload_id, line_no, {_FILLED_COLUMNS} FROM readable)
SELECT upload_id, line_no, {FEATURE_NAMES} FROM {features("settled")}
"""
