"""What the jobs of ``requests`` return, in DuckDB SQL.

DuckDB also takes trailing commas, NaN and Infinity for JSON, so these hold for bodies without those.
"""

from riskframe.operators.requests import FORM_FIELDS
from riskframe.plans.common_sql import (
    INPUT_DEFAULTS_CTES,
    TEMPLATE_CTES,
    name_list,
    number,
    parsed_number,
    fill_nulls_with_unknown,
)

_TEXT_FIELDS = [
    name for name, (data_type, _) in FORM_FIELDS.items() if data_type == "string"
]


def _parsed_integer(text: str) -> str:
    return (
        f"(CASE WHEN {parsed_number(text)} % 1 = 0 THEN TRY_CAST({text} AS BIGINT) END)"
    )


def _field_value(name: str) -> str:
    read = {"double": parsed_number, "bigint": _parsed_integer, "string": str}[
        FORM_FIELDS[name][0]
    ]
    return read(f"fields['{name}']")


def _field_or_default(name: str) -> str:
    default = FORM_FIELDS[name][1]
    return f"if(map_contains(fields, '{name}'), {_field_value(name)}, {'NULL' if default is None else repr(default)})"


def _template_value(name: str) -> str:
    if name in _TEXT_FIELDS:
        return f"coalesce((SELECT {name} FROM template), 'Unknown')"
    is_whole = name in ("transaction_id", "transaction_dt")
    return f"coalesce((SELECT {name if is_whole else number(name)} FROM template), 0)"


def _overlay_field(name: str) -> str:
    value = f"coalesce({_field_value(name)}, {_template_value(name)})"
    return (
        f"coalesce(nullif({value}, ''), 'Unknown')"
        if name.endswith("emaildomain")
        else value
    )


# Common table expressions: each request's ``verdicts``, and the ``accepted`` records with a map of their fields.
VALIDATION_CTES = f"""
bodies AS MATERIALIZED (
    SELECT request_id, CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(request_body) THEN request_body END AS body
          FROM score_requests)),
arrays AS MATERIALIZED (
    SELECT * FROM bodies WHERE len(list_filter(items, lambda x: json_type(x) = 'OBJECT')) = len(items)),
records AS (SELECT request_id, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS record FROM arrays),
entries AS MATERIALIZED (
    SELECT request_id, record_no, e.key, e.type, e.value ->> '$' AS text FROM records, json_each(record) e
    QUALIFY row_number() OVER (PARTITION BY request_id, record_no, e.key ORDER BY e.id DESC) = 1),
faults AS (
    SELECT request_id, record_no,
           CASE WHEN key = 'transaction_amt' AND ({parsed_number("text")} > 0) IS NOT TRUE THEN 1
                WHEN key = 'transaction_dt' AND ({_parsed_integer("text")} >= 0) IS NOT TRUE THEN 2
                WHEN key IN ('card1', 'card2', 'card3', 'card5') AND type != 'NULL'
                     AND {parsed_number("text")} IS NULL THEN 3
                WHEN key IN {name_list(_TEXT_FIELDS)} AND type NOT IN ('VARCHAR', 'NULL') THEN 3 END AS fault
    FROM entries WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY record_no, fault) = 1),
verdicts AS MATERIALIZED (
    SELECT request_id, arrays.items IS NOT NULL AND fault IS NULL AS accepted,
           if(arrays.items IS NULL, 'bad_body', ['bad_amount', 'bad_time', 'bad_field'][fault]) AS reason,
           len(arrays.items)::INT AS record_count, record_no AS bad_record_no
    FROM bodies LEFT JOIN arrays USING (request_id) LEFT JOIN faults USING (request_id)),
accepted AS MATERIALIZED (
    SELECT request_id, record_no,
           map_from_entries(coalesce(list({{k: key, v: text}}) FILTER (key IS NOT NULL), [])) AS fields
    FROM records LEFT JOIN entries USING (request_id, record_no)
    WHERE request_id IN (SELECT request_id FROM verdicts WHERE accepted) GROUP BY request_id, record_no)"""

_FORM_CTES = f"""{VALIDATION_CTES},
forms AS (SELECT *, {", ".join(f"{_field_or_default(name)} AS {name}" for name in FORM_FIELDS)} FROM accepted)"""

VALIDATE_REQUESTS_SQL = f"WITH {VALIDATION_CTES} SELECT * FROM verdicts"

APPLY_REQUEST_DEFAULTS_SQL = f"""
WITH {_FORM_CTES}
SELECT * EXCLUDE (fields),
       list_sort(list_filter(map_keys(fields), lambda key: key NOT IN {name_list(FORM_FIELDS)})) AS extra_keys
FROM forms
"""

FEATURE_BREAKDOWN_SQL = rf"""
WITH {_FORM_CTES}
SELECT request_id, record_no, (transaction_dt // 3600 % 24)::INT AS hour_no, transaction_dt // 86400 AS day_no,
       day_no % 7 IN (5, 6) AS is_weekend, transaction_amt > 500 AS high_amount,
       round_even(ln(1 + transaction_amt), 3) AS amt_log,
       CASE WHEN card1 > 0 THEN round_even(transaction_amt / (card1 + 1), 4) ELSE 0 END AS amt_to_card1_ratio,
       p_emaildomain = r_emaildomain AS email_match, regexp_matches(p_emaildomain, '\p{{Nd}}') AS p_email_has_digit,
       p_emaildomain IN ('', 'Unknown') AS p_email_unknown, card6 = 'Unknown' AS card_type_unknown, device_type
FROM {fill_nulls_with_unknown("forms", _TEXT_FIELDS)}
"""

OVERLAY_TEMPLATE_SQL = f"""
WITH {VALIDATION_CTES}, {TEMPLATE_CTES}
SELECT request_id, record_no, {", ".join(f"{_overlay_field(name)} AS {name}" for name in FORM_FIELDS)},
       {" + ".join(f"(fields['{name}'] IS NOT NULL)::INT" for name in FORM_FIELDS)} AS overridden,
       {", ".join(f"{_template_value(name)} AS {name}" for name in ("transaction_id", "addr1", "c1"))}
FROM accepted
"""

SERVING_SCHEMA_SQL = f"WITH {INPUT_DEFAULTS_CTES} SELECT * FROM input_defaults"

ALIGN_REQUESTS_SQL = f"""
WITH {_FORM_CTES}, {INPUT_DEFAULTS_CTES},
supplied AS (
    SELECT request_id, record_no, replace(key, '-', '_') AS feature, first(text ORDER BY contains(key, '-')) AS text
    FROM (SELECT request_id, record_no, unnest({name_list(FORM_FIELDS)}) AS key,
                 unnest([{", ".join(f"{name}::VARCHAR" for name in FORM_FIELDS)}]) AS text FROM forms
          UNION ALL
          SELECT request_id, record_no, key, text FROM entries WHERE key NOT IN {name_list(FORM_FIELDS)})
    GROUP BY ALL),
wanted AS (SELECT request_id, record_no, unnest((SELECT list(i) FROM input_defaults i), recursive := true) FROM forms),
lists AS (
    SELECT request_id, record_no,
           list(coalesce({parsed_number("text")}, default_number) ORDER BY input_no)
               FILTER (kind = 'numeric') AS numbers,
           list(coalesce(text, 'Unknown') ORDER BY input_no) FILTER (kind = 'categorical') AS categories
    FROM wanted LEFT JOIN supplied USING (request_id, record_no, feature) GROUP BY ALL)
SELECT request_id, record_no, coalesce({_parsed_integer("text")}, 999999 + record_no) AS transaction_id, transaction_dt,
       coalesce(numbers, []) AS numbers, coalesce(categories, []) AS categories
FROM forms LEFT JOIN lists USING (request_id, record_no)
LEFT JOIN (SELECT * FROM supplied WHERE feature = 'transaction_id') USING (request_id, record_no)
"""
