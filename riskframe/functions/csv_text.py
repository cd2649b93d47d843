"""Expressions for CSV lines whose schema can vary by row, which ``from_csv`` does not support.

Fields are comma-delimited and optionally double-quoted. Embedded quotes are escaped by doubling, and a
backslash is a literal character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_from_entries,
    map_values,
    nullif,
    regexp_extract_all,
    repeat,
    replace,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from riskframe.functions.columns import literal

# Possessive quantifiers match a field of any length in linear time and constant stack space.
_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'
has_unclosed_quote = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field. Only a field's leading quote opens one."""
    return line.contains('"') & ~line.rlike(
        rf"\A{has_unclosed_quote}(?:,{has_unclosed_quote})*+\z"
    )


def close_open_quote(line: Column) -> Column:
    """Append a closing quote if the record was truncated inside a quoted field."""
    return when(ends_inside_quotes(line), concat(line, lit('"'))).otherwise(line)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def _quote(field: Column) -> Column:
    quoted_field = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[",\r\n]'), quoted_field).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Empty fields become empty strings."""
    raw_fields = regexp_extract_all(
        concat(close_open_quote(line), lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def join_fields(fields: Column, num_fields: Column) -> Column:
    """Build a CSV line with exactly ``num_fields`` fields, truncating or padding with empty fields as needed."""
    line = array_join(transform(F.slice(fields, 1, num_fields), _quote), ",")
    return concat(line, repeat(lit(","), num_fields - size(fields)))


def field_position(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of a name in the header, or -1 if it is missing."""
    return array_position(header, name).cast("int") - 1


def field_positions(header: Column, field_names: Sequence[str]) -> Column:
    """Return the :func:`field_position` of each of ``field_names``, none of which may repeat in the header.

    Spark scans arrays and maps linearly, but its JSON reader uses a hash lookup for fields. Round-tripping the
    header as a name-to-index JSON object costs O(len(header) + len(field_names)) rather than their product.
    """
    index_by_name = {
        name: index for index, name in enumerate(dict.fromkeys(field_names))
    }
    entries = transform(
        header,
        lambda name, position: when(
            name.isin(list(index_by_name)), struct(name, position)
        ),
    )
    header_json = to_json(map_from_entries(array_compact(entries)))
    json_options = {
        "columnNameOfCorruptRecord": "_" + max(index_by_name, key=len, default="")
    }
    position_struct = from_json(
        header_json,
        StructType([StructField(name, IntegerType()) for name in index_by_name]),
        json_options,
    )
    positions = map_values(
        from_json(
            to_json(position_struct, {"ignoreNullFields": "false"}), "map<string, int>"
        )
    )
    requested_indices = literal(
        [index_by_name[name] for name in field_names], "array<int>"
    )
    # Wrap the positions in a single-element array so they are evaluated once rather than for every index.
    return transform(
        array(positions),
        lambda lookup: transform(
            requested_indices, lambda i: coalesce(lookup[i], lit(-1))
        ),
    )[0]


def get_field_at(fields: Column, position: Column) -> Column:
    """Return the field at ``position``, or null if it is empty or out of bounds."""
    return nullif(get(fields, position), lit(""))
