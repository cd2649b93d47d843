"""Read JSON values as strings while preserving their type and numeric precision.

Spark's JSON reader converts numbers through doubles, and reading as text loses the distinction between strings,
numbers, and missing or null values. Documents are therefore *tagged* first: each string value gets a marker
prefix, and each number and null is wrapped, as in ``[0,"1.50"]``. A tagged document is valid JSON if and only if
the original is, and the original value can be recovered from any text read from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, substr, substring_index, when

_MARK = "'"
_WRAPPER_START = '[0,"'

# Each match is anchored to the end of the previous one and skips whole strings, leaving their contents unchanged.
_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_CONTENT}"\s*+:)*+")({_CONTENT}")'
_NEXT_NUMBER_OR_NULL = rf'\G((?:[^"0-9n-]++|"{_CONTENT}")*+)({_NUMBER}|null)'
_WRAPPED_OR_MARKED = rf'\[0,"([-+.0-9eEnul]++)"\]|(?<!\\)("){_MARK}({_CONTENT}")(?!:)'


def tag_json_values(document: Column | str) -> Column:
    """Prefix a document's string values with a marker and wrap its numbers and nulls. Keys are unchanged."""
    with_tagged_strings = regexp_replace(document, _NEXT_STRING_VALUE, f"$1{_MARK}$2")
    return regexp_replace(with_tagged_strings, _NEXT_NUMBER_OR_NULL, '$1[0,"$2"]')


def unguarded(part: Column | str) -> Column:
    """Restore the original JSON of a non-string value read from a tagged document, without its whitespace."""
    return regexp_replace(part, _WRAPPED_OR_MARKED, "$1$2$3")


def is_json_string(value: Column) -> Column:
    """Check whether a value read from a tagged document is a JSON string. Return null if it is missing."""
    return value.startswith(_MARK)


def json_value_to_text(value: Column) -> Column:
    """Return the contents of a tagged string, null for a null or missing value, and JSON text otherwise."""
    # Numbers inside arrays are also wrapped, so only a scalar has this prefix and it can be extracted without a regex.
    scalar_number = substring_index(substr(value, lit(len(_WRAPPER_START) + 1)), '"', 1)
    non_string_text = when(value.startswith(_WRAPPER_START), scalar_number).otherwise(
        unguarded(value)
    )
    return when(is_json_string(value), substr(value, lit(2))).when(
        value != '[0,"null"]', non_string_text
    )
