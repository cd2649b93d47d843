"""Scoring requests: validate JSON arrays of records, explode them and align the records to a model's inputs.

Except for building responses, every step is a per-row projection or explode using Spark's JSON
parser. These steps need no shuffle and work on both streaming and batch DataFrames.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    exists,
    forall,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    length,
    lit,
    map_entries,
    nullif,
    posexplode,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from riskframe.functions.columns import array_of, literal
from riskframe.functions.features import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    build_features_from_columns,
    is_weekend_sql,
)
from riskframe.functions.json_text import (
    tag_json_values,
    is_json_string,
    unguarded,
    json_value_to_text,
)
from riskframe.functions.numbers import parse_number, parse_whole_number
from riskframe.operators.cleaning import fill_text
from riskframe.operators.serving import InputLayout, Template
from riskframe.schema import AMOUNT, FIRST_SURROGATE_ID, KEY, TIME, UNKNOWN

# Request form fields, each mapped to its data type and the default used when its key is absent.
FORM_FIELDS = {
    AMOUNT: ("double", 50.0),
    TIME: ("bigint", 18403200),
    "product_cd": ("string", "W"),
    "card1": ("double", None),
    "card2": ("double", None),
    "card3": ("double", None),
    "card4": ("string", UNKNOWN),
    "card5": ("double", None),
    "card6": ("string", UNKNOWN),
    "p_emaildomain": ("string", UNKNOWN),
    "r_emaildomain": ("string", UNKNOWN),
    "device_type": ("string", UNKNOWN),
}

RECORD_KEY = ("request_id", "record_no")

_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "double": parse_number,
    "bigint": parse_whole_number,
    "string": lambda text: text,
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def add_request_validation(requests: DataFrame) -> DataFrame:
    """Validate requests, adding ``accepted`` and, where applicable, ``reason``, ``record_count`` and ``bad_record_no``.

    A body that is not a standard JSON array of objects is rejected as ``bad_body``. Otherwise the reason
    is the first error in the first invalid record: ``bad_amount``, ``bad_time`` or ``bad_field``.
    """
    body = col("request_body")
    records = col("parsed.records")
    errors = col("faults")
    schema = f"records array<struct<{', '.join(f'{name}: string' for name in FORM_FIELDS)}>>, unparsed string"
    parsed = from_json(
        concat(lit('{"records":'), tag_json_values(body), lit("}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    # Spark ignores text after a JSON document. No trailing text parses under both the object and array wrappers.
    no_trailing_text = json_array_length(concat(lit("["), body, lit("]"))) == 1
    well_formed = (
        col("parsed.unparsed").isNull()
        & no_trailing_text
        & forall(records, lambda r: r.isNotNull())
    )
    reason = when(errors.isNull(), "bad_body").otherwise(get(array_compact(errors), 0))
    first_invalid_no = array_position(
        transform(errors, lambda error: error.isNotNull()), True
    )
    return (
        requests.withColumn("parsed", parsed)
        .withColumn(
            "faults", when(well_formed, transform(records, _first_validation_error))
        )
        .select(
            *requests.columns,
            reason.isNull().alias("accepted"),
            reason.alias("reason"),
            array_size(errors).alias("record_count"),
            nullif(first_invalid_no, lit(0)).cast("int").alias("bad_record_no"),
        )
    )


def _first_validation_error(record: Column) -> Column:
    def violates_rule(value: Column, rule: Callable[[Column], Column]) -> Column:
        return value.isNotNull() & ~forall(
            array(json_value_to_text(value)), rule
        ).eqNullSafe(True)

    def get_other_fields(data_type: str) -> Column:
        return array(
            *(
                record[name]
                for name, (dtype, _) in FORM_FIELDS.items()
                if dtype == data_type and name != AMOUNT
            )
        )

    numbers = array_compact(transform(get_other_fields("double"), json_value_to_text))
    has_invalid_number = exists(numbers, lambda text: parse_number(text).isNull())
    has_invalid_string = exists(
        get_other_fields("string"),
        lambda value: ~is_json_string(value) & json_value_to_text(value).isNotNull(),
    )
    return (
        when(
            violates_rule(record[AMOUNT], lambda amount: parse_number(amount) > 0),
            "bad_amount",
        )
        .when(
            violates_rule(record[TIME], lambda time: parse_whole_number(time) >= 0),
            "bad_time",
        )
        .when(has_invalid_number | has_invalid_string, "bad_field")
    )


def explode_accepted_records(
    validated_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record of each accepted request, with its tagged JSON text as ``record``."""
    records = when(
        col("accepted"), from_json(tag_json_values("request_body"), "array<string>")
    )
    exploded_df = validated_df.select(
        "request_id", *keep, posexplode(records).alias("position", "record")
    )
    return exploded_df.selectExpr(
        "request_id", "position + 1 as record_no", *keep, "record"
    )


def _json_members(json_object: Column) -> Column:
    """Return the text between the braces of a JSON object, or null if it is empty."""
    return nullif(trim(substring(json_object, 2, length(json_object) - 2)), lit(""))


def _prepend_members(*members: Column) -> Column:
    """Prepend JSON members to the record. Duplicate keys resolve to the last value, so the record takes precedence."""
    return concat(
        lit("{"), concat_ws(",", *members, _json_members(col("record"))), lit("}")
    )


def _default_members() -> Column:
    return tag_json_values(
        lit(
            json.dumps({name: default for name, (_, default) in FORM_FIELDS.items()})[
                1:-1
            ]
        )
    )


def _normalised_members() -> Column:
    """Return the record's members with hyphenated keys, replacing the hyphens with underscores."""

    def normalise_key(entry: Column) -> Column:
        member = to_json(create_map(translate(entry["key"], "-", "_"), entry["value"]))
        return when(entry["key"].contains("-"), btrim(member, lit("{}")))

    entries = map_entries(from_json("record", "map<string, string>"))
    return when(col("record").contains("-"), transform(entries, normalise_key))


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _extract_fields(record: Column | str, keys: Iterable[str]) -> Column:
    """Extract the tagged values of ``keys`` into a struct, with null for absent keys."""
    return from_json(record, _string_schema(keys))


def _parse_form_fields() -> list[Column]:
    return [
        _FIELD_PARSERS[dtype](json_value_to_text(col(f"form.{name}"))).alias(name)
        for name, (dtype, _) in FORM_FIELDS.items()
    ]


def parse_form_records(records: DataFrame) -> DataFrame:
    """Parse records into typed form fields with defaults, plus any ``extra_keys`` and the untagged ``record``."""
    extra_keys = sort_array(
        array_except(
            json_object_keys("record"), literal(list(FORM_FIELDS), "array<string>")
        )
    )
    forms = records.withColumn(
        "form", _extract_fields(_prepend_members(_default_members()), FORM_FIELDS)
    )
    untagged_record = unguarded("record").alias("record")
    return forms.select(
        *RECORD_KEY,
        *_parse_form_fields(),
        extra_keys.alias("extra_keys"),
        untagged_record,
    )


def align_records(
    records: DataFrame, layout: InputLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Align records to a model's input layout, using their own id or a surrogate derived from ``record_no``.

    Hyphenated keys are accepted, but the underscore spelling takes precedence. The JSON parser maps
    values directly to fields, so the cost per record is its size plus the model's, not their product.
    """
    inputs = dict.fromkeys([KEY, TIME, *layout.number_defaults, *layout.categorical])
    # Rename fields by position, since names that differ only in case are ambiguous to Spark.
    aliases = {name: f"field_{i}" for i, name in enumerate(inputs) if "-" not in name}
    raw_values = _extract_fields(
        _prepend_members(_normalised_members(), _default_members()), aliases
    ).cast(_string_schema(aliases.values()))

    def field_sql(name: str) -> str:
        return f"texts.{aliases[name]}" if name in aliases else "null"

    numbers = zip_with(
        array_of(map(field_sql, layout.number_defaults), "string"),
        literal(list(layout.number_defaults.values()), "array<double>"),
        lambda value, default: coalesce(
            when(value.isNotNull(), parse_number(json_value_to_text(value))), default
        ),
    )
    categories = transform(
        array_of(map(field_sql, layout.categorical), "string"),
        lambda value: coalesce(json_value_to_text(value), lit(UNKNOWN)),
    )
    key_and_time = {
        name: json_value_to_text(col(field_sql(name))) for name in (KEY, TIME)
    }
    parsed_df = records.withColumn("texts", raw_values).withColumns(key_and_time)
    return parsed_df.select(
        *RECORD_KEY,
        *keep,
        coalesce(
            parse_whole_number(col(KEY)), col("record_no") + (FIRST_SURROGATE_ID - 1)
        ).alias(KEY),
        parse_whole_number(col(TIME)).alias(TIME),
        numbers.alias("numbers"),
        categories.alias("categories"),
    )


def overlay_records(records: DataFrame, template: Template) -> DataFrame:
    """Build complete what-if payments by overriding the template row with each record's supplied form fields."""

    def coalesce_sql(name: str, data_type: str) -> str:
        value = f"coalesce({name}, {data_type}(template.{name}))"
        return (
            f"coalesce(nullif({value}, ''), '{UNKNOWN}')"
            if name.endswith("emaildomain")
            else value
        )

    forms = records.withColumn("form", _extract_fields("record", FORM_FIELDS))
    return forms.select(
        *RECORD_KEY, *_parse_form_fields(), template.as_struct().alias("template")
    ).selectExpr(
        *RECORD_KEY,
        *(
            f"{coalesce_sql(name, data_type)} as {name}"
            for name, (data_type, _) in FORM_FIELDS.items()
        ),
        " + ".join(f"int({name} is not null)" for name in FORM_FIELDS)
        + " as overridden",
        f"template.* except ({', '.join(FORM_FIELDS)})",
    )


def risk_signals(forms: DataFrame) -> DataFrame:
    """Derive analyst-facing features from :func:`parse_form_records` output, as rounded values and boolean flags.

    They are slightly more lenient than the model's features: any Unicode digit matches, and an empty
    domain counts as unknown. Times retain their full 64-bit range.
    """
    day = f"({TIME} div {SECONDS_PER_DAY})"
    features_df = fill_text(forms).withColumns(build_features_from_columns(FORM_FIELDS))
    return features_df.selectExpr(
        *RECORD_KEY,
        f"int({TIME} div {SECONDS_PER_HOUR} % 24) as hour_no",
        f"{day} as day_no",
        f"{is_weekend_sql(day)} as is_weekend",
        "high_amount = 1 as high_amount",
        "bround(amt_log, 3) as amt_log",
        "bround(amt_to_card1_ratio, 4) as amt_to_card1_ratio",
        "email_match = 1 as email_match",
        r"p_emaildomain rlike r'\p{Nd}' as p_email_has_digit",
        f"p_emaildomain in ('', '{UNKNOWN}') as p_email_unknown",
        "card_type_unknown = 1 as card_type_unknown",
        "device_type",
    )


def build_responses(validated_df: DataFrame, results: DataFrame) -> DataFrame:
    """Build one response per accepted request, with results in record order. Its size is bounded by the request's."""
    result = struct(
        "record_no", KEY, "probability", "prediction", "prediction_label"
    ).alias("result")
    # Empty requests also get a response: their placeholder row has a null result, which collect_list skips.
    accepted_df = validated_df.filter("accepted").select("request_id")
    return (
        results.select("request_id", result)
        .unionByName(accepted_df, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            lit("success").alias("status"),
            sort_array(collect_list("result")).alias("results"),
        )
    )
