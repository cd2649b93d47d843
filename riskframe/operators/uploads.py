"""Uploaded CSV files, stored as a table of headers and a table of raw lines.

Values that depend on a file's layout are computed once, from its header. One file may contain most of the
lines, so lines are joined to headers on file *and* block of line numbers, which spreads a file across tasks.
Blocks get progressively larger, so both their count and size scale with the square root of the file's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    bit_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from riskframe.execution import get_shuffle_partition_count
from riskframe.functions.columns import literal
from riskframe.functions.csv_text import (
    get_field_at,
    close_open_quote,
    field_position,
    field_positions,
    join_fields,
    split_fields,
)
from riskframe.functions.numbers import DECIMAL_TEXT, parse_integer, parse_number
from riskframe.operators.frames import create_small_dataframe
from riskframe.operators.ordered import BLOCK, block_offsets
from riskframe.operators.preparation import ENGINEERED, NUMERIC, ModelInput
from riskframe.operators.serving import InputLayout
from riskframe.schema import AMOUNT, FIRST_SURROGATE_ID, KEY, PRODUCT, TIME, UNKNOWN

LINE_KEY = ("upload_id", "line_no")
FIRST_BLOCK_LINES = 128
PART_LINES = 1_000_000

# Candidate column types in order of preference, each with its flag in the type bitmask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8, "date": 16}


def read_headers(files: DataFrame) -> DataFrame:
    """Parse each file's ``column_names``, replacing hyphens with underscores, then flag duplicate names."""
    names = col("column_names")
    return files.select(
        "upload_id",
        "header_line",
        split_fields(translate("header_line", "-", "_")).alias("column_names"),
    ).withColumn("name_clash", size(array_distinct(names)) < size(names))


def rejected_files(headers: DataFrame) -> DataFrame:
    """Return files rejected for duplicate column names, with the ``clashing_names`` the uploader must fix."""
    names = col("column_names")
    duplicates = array_distinct(
        F.filter(names, lambda name, position: field_position(names, name) < position)
    )
    return headers.filter("name_clash").select(
        "upload_id", "header_line", duplicates.alias("clashing_names")
    )


def check_headers(headers: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Compare each file's column names with the source columns of a model's inputs."""
    names = col("column_names")
    expected = [TIME, *(entry.feature for entry in inputs if entry.kind != ENGINEERED)]
    return headers.select(
        "upload_id",
        names,
        "name_clash",
        array_contains(names, KEY).alias("has_id"),
        sort_array(array_except(literal(expected, "array<string>"), names)).alias(
            "missing_names"
        ),
        sort_array(
            array_except(names, literal([KEY, *expected], "array<string>"))
        ).alias("extra_names"),
    )


def _join_headers(
    lines: DataFrame, headers: DataFrame, how: str, **header_exprs: Column
) -> DataFrame:
    """Join non-blank lines to their headers, adding ``fields`` and a zero-based ``line_index`` within the file."""
    names = col("column_names")
    header_exprs |= {
        f"{name}_place": field_position(names, name) for name in (KEY, TIME, AMOUNT)
    }
    join_keys = ["upload_id", BLOCK]
    num_partitions = get_shuffle_partition_count(lines.sparkSession)
    block_sql = f"floor(sqrt(greatest(line_no, 0) / {FIRST_BLOCK_LINES})) as {BLOCK}"
    block_lines_df = lines.selectExpr(
        "*", block_sql, "int(trim(line_text) != '') as filled"
    )

    # If the line index is unused, Spark prunes the offsets and the window, and this scan reads only the keys.
    offsets_df = block_offsets(block_lines_df, ["upload_id"], ["filled"]).selectExpr(
        *join_keys, "filled as lines_before"
    )
    blocks_df = offsets_df.join(headers, "upload_id", how).repartition(
        num_partitions, *join_keys
    )
    block_headers_df = blocks_df.withColumns(
        {"column_count": size(names), **header_exprs}
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("line_no"))
    numbered_df = (
        block_lines_df.filter("filled = 1")
        .repartition(num_partitions, *join_keys)
        .withColumn("place", row_number)
    )
    # Both sides grow with the data, and broadcasting the lines would limit parallelism to the few header tasks.
    joined_df = numbered_df.join(block_headers_df.hint("merge"), join_keys)
    return joined_df.withColumns(
        {
            "line_index": expr("lines_before + place - 1"),
            "fields": split_fields(col("line_text")),
        }
    ).drop(BLOCK, "filled", "place", "lines_before")


def read_lines(
    lines: DataFrame, headers: DataFrame, **header_exprs: Column
) -> DataFrame:
    """Parse the non-blank lines of known files that were not rejected.

    Columns in ``header_exprs`` are computed once from a header's ``column_names``, not for each line.
    """
    return _join_headers(
        lines, headers.filter("not name_clash"), "inner", **header_exprs
    )


def _has_column(name: str) -> Column:
    return expr(f"{name}_place >= 0")


def _cell(name: str) -> Column:
    return get("fields", f"{name}_place")


def _positions(names: Iterable[str]) -> Column:
    return field_positions(col("column_names"), list(names))


def explode_cells(parsed_df: DataFrame) -> DataFrame:
    """Return one row per line and header column, with its ``cell_text``."""
    return parsed_df.select(
        *LINE_KEY, "fields", posexplode_outer("column_names")
    ).select(
        *LINE_KEY,
        (col("pos") + 1).alias("column_no"),
        col("col").alias("column_name"),
        get_field_at(col("fields"), col("pos")).alias("cell_text"),
    )


def with_transaction_ids(parsed_df: DataFrame) -> DataFrame:
    """Add each line's transaction id, or a consecutive surrogate id if the file has no id column."""
    transaction_id = when(_has_column(KEY), parse_integer(_cell(KEY))).otherwise(
        FIRST_SURROGATE_ID + col("line_index")
    )
    return parsed_df.withColumns(
        {KEY: transaction_id, "is_surrogate": ~_has_column(KEY)}
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return every non-blank line with its quarantine ``reason``, which is null for valid lines."""
    amount = parse_number(_cell(AMOUNT))
    time = parse_number(_cell(TIME))
    reason = (
        when(col("column_names").isNull(), "no_file")
        .when(col("name_clash"), "name_clash")
        .when(size("fields") != col("column_count"), "field_count")
        .when(_has_column(AMOUNT) & ~(amount > 0).eqNullSafe(True), "bad_amount")
        .when(
            _has_column(TIME) & ~((time >= 0) & (time % 1 == 0)).eqNullSafe(True),
            "bad_time",
        )
    )
    return _join_headers(lines, headers, "left").select(
        *LINE_KEY, reason.alias("reason"), "line_text"
    )


def _compatible_type_mask(cell: Column) -> Column:
    """Return the bitmask of types compatible with a cell, or null for a null cell."""
    bits = _TYPE_BITS
    integer_value = parse_integer(cell)
    numeric_mask = (
        when(integer_value.isNull(), bits["double"])
        .when(integer_value.try_cast("int").isNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["int"] | bits["bigint"] | bits["double"])
    )
    is_date = (
        cell.rlike(r"\A *+[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z")
        & cell.try_cast("date").isNotNull()
    )
    return (
        when(cell.rlike(DECIMAL_TEXT), numeric_mask)
        .when(cell.rlike(r"(?i)\A *+(true|false) *+\z"), bits["boolean"])
        .when(is_date, bits["date"])
        .when(cell.isNotNull(), 0)
    )


def infer_column_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer the type and model role of each column in accepted files, using the first type that fits all its cells."""
    stats_df = (
        explode_cells(read_lines(lines, headers))
        .groupBy("upload_id", "column_no")
        .agg(
            count("cell_text").alias("cells"),
            bit_and(_compatible_type_mask(col("cell_text"))).alias("fitting"),
        )
    )
    columns_df = headers.filter(~col("name_clash")).select(
        "upload_id", posexplode_outer("column_names")
    )
    compatible_types = (
        when(col("fitting").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    inferred_type = col("inferred_type")
    role = when(inferred_type == "string", "categorical").when(
        inferred_type.isin("boolean", "date"), "other"
    )
    return (
        columns_df.withColumn("column_no", col("pos") + 1)
        .join(stats_df, ["upload_id", "column_no"], "left")
        .select(
            "upload_id",
            "column_no",
            col("col").alias("column_name"),
            zeroifnull("cells").alias("value_count"),
            coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        )
        .withColumn("column_role", role.otherwise("numeric"))
    )


def align_lines(
    lines: DataFrame, headers: DataFrame, layout: InputLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Align parsed lines to a model's input layout. A missing amount or time defaults to 0, not the template value.

    ``keep`` may also include the amount and product columns, which are passed through without defaults.
    """
    defaults = [
        0.0 if name == AMOUNT else default
        for name, default in layout.number_defaults.items()
    ]
    positions = {
        "number_places": _positions(layout.number_defaults),
        "category_places": _positions(layout.categorical),
    }
    fields = col("fields")

    def parse_or_default(position: Column, default: Column) -> Column:
        return coalesce(
            when(position >= 0, parse_number(get(fields, position))), default
        )

    numbers = zip_with(
        "number_places", literal(defaults, "array<double>"), parse_or_default
    )
    categories = transform(
        "category_places",
        lambda position: coalesce(get_field_at(fields, position), lit(UNKNOWN)),
    )
    parsed_df = read_lines(
        lines,
        headers,
        **positions,
        product_place=field_position(col("column_names"), PRODUCT),
    )
    passthrough_columns = {
        AMOUNT: parse_number(_cell(AMOUNT)),
        PRODUCT: get_field_at(fields, col("product_place")),
    }
    return with_transaction_ids(parsed_df.withColumns(passthrough_columns)).select(
        *LINE_KEY,
        *keep,
        KEY,
        zeroifnull(parse_number(_cell(TIME))).alias(TIME),
        numbers.alias("numbers"),
        categories.alias("categories"),
    )


def input_completeness(
    lines: DataFrame, headers: DataFrame, inputs: Sequence[ModelInput]
) -> DataFrame:
    """For each client-supplied model input, count the lines where it is valid, has no column, is empty or is invalid."""
    supplied_inputs = [entry for entry in inputs if entry.kind != ENGINEERED]
    cell = get_field_at(col("fields"), col("place"))
    is_numeric = get(
        literal([entry.kind == NUMERIC for entry in supplied_inputs], "array<boolean>"),
        col("position"),
    )
    states = ["given_lines", "absent_lines", "empty_lines", "unusable_lines"]
    state = (
        when(col("place") < 0, "absent_lines")
        .when(cell.isNull(), "empty_lines")
        .when(is_numeric & parse_number(cell).isNull(), "unusable_lines")
        .otherwise("given_lines")
    )
    counts = (
        read_lines(
            lines,
            headers,
            places=_positions(entry.feature for entry in supplied_inputs),
        )
        .select("fields", posexplode_outer("places").alias("position", "place"))
        .select("position", state.alias("state"))
        .groupBy("position")
        .agg(*(count_if(col("state") == name).alias(name) for name in states))
    )
    inputs_df = create_small_dataframe(
        lines.sparkSession,
        [(position, *entry) for position, entry in enumerate(supplied_inputs)],
        "position int, input_no bigint, feature string, kind string",
    )
    return inputs_df.join(counts, "position", "left").drop("position").fillna(0, states)


def scored_file_lines(
    scored_df: DataFrame, headers: DataFrame, lines_per_part: int = PART_LINES
) -> DataFrame:
    """Build each file's output ``text`` with two result columns appended, in parts that each start with the header.

    ``scored_df`` must have each line's ``line_index`` and its file's ``column_count``. Lines with the expected
    field count are passed through; others are padded or truncated to keep the result columns aligned.
    """
    index = col("line_index")
    column_count = col("column_count")
    fields = split_fields(col("line_text"))
    part = expr(f"line_index div {lines_per_part}").alias("part")
    source_text = when(
        size(fields) == column_count, close_open_quote(col("line_text"))
    ).otherwise(join_fields(fields, column_count))
    text = concat_ws(
        ",", source_text, col("probability").cast("string"), "prediction_label"
    )
    body_df = scored_df.select("upload_id", part, index, text.alias("text"))

    valid_headers_df = headers.filter(~col("name_clash")).select(
        "upload_id", "header_line"
    )
    later_parts_df = scored_df.filter(
        (index > 0) & (index % lines_per_part == 0)
    ).select("upload_id", part)
    parts_df = valid_headers_df.withColumn("part", lit(0)).unionByName(
        valid_headers_df.join(later_parts_df, "upload_id")
    )
    output_header = concat("header_line", lit(",probability,prediction_label"))
    return body_df.union(parts_df.select("upload_id", "part", lit(-1), output_header))
