"""Fast path for parsing JSON objects with the expected layout.

Nearly all producers write exactly the schema's fields, in order and correctly typed, and escape
only quotes. A single regex validates this *plain* layout. The fields can then be extracted by
splitting on quotes, which is much faster than strict parsing.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

_INTEGER_PATTERN = r"-?+(?!0\d)\d++"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.\d++)?+"

# Characters allowed unescaped in a string. Java matches these ranges several times faster than a
# negated class. They stop below U+FFFD, the replacement character for invalid UTF-8.
_UNESCAPED_CHARS_PATTERN = r"[#-\[\]-\x{d7ff} !]*+"
_STRING_PATTERN = rf'"{_UNESCAPED_CHARS_PATTERN}(?:\\"{_UNESCAPED_CHARS_PATTERN})*+"'

# Replaces escaped quotes during splitting. Safe because plain values have no control characters.
_ESCAPED_QUOTE_PLACEHOLDER = "\x01"


def has_plain_layout(value: Column, schema: StructType) -> Column:
    """Return whether a value has exactly the schema's fields, in order and correctly typed."""
    return value.cast("string").rlike(rf"\A{_build_layout_pattern(schema)}\z")


def split_plain_json(value: Column, schema: StructType) -> Column:
    """Split a value on unescaped quotes, or return null if it does not have the plain layout."""
    text = replace(value.cast("string"), lit('\\"'), lit(_ESCAPED_QUOTE_PLACEHOLDER))
    return when(has_plain_layout(value, schema), split(text, '"'))


def parse_plain_object(
    tokens: Column, schema: StructType, presence_fields: Sequence[str] = ()
) -> Column:
    """Parse tokens into the same struct as ``strict_json.parse_object``. Null input yields null."""
    flags = [lit(True).alias(f"has_{name}") for name in presence_fields]
    return when(
        tokens.isNotNull(),
        struct(*_extract_fields(tokens, schema, count(2, 2)), *flags),
    )


def _build_layout_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_patterns = (
            f'"{field.name}": ?+{_build_layout_pattern(field.dataType)}'
            for field in data_type
        )
        return r"\{" + ", ?+".join(field_patterns) + r"\}"
    if isinstance(data_type, StringType):
        return _STRING_PATTERN
    return _NUMBER_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN


def _extract_fields(
    tokens: Column, schema: StructType, indices: Iterator[int]
) -> list[Column]:
    """Extract typed fields. ``indices`` yields the token index after each quoted name or value."""
    values = []
    for field in schema:
        after_name_index = next(indices)
        if isinstance(field.dataType, StructType):
            value = struct(*_extract_fields(tokens, field.dataType, indices))
        elif isinstance(field.dataType, StringType):
            value = replace(
                tokens[next(indices) - 1], lit(_ESCAPED_QUOTE_PLACEHOLDER), lit('"')
            )
        else:
            after_colon = substr(tokens[after_name_index], lit(2))
            delimiter = "}" if field.name == schema.names[-1] else ","
            value = substring_index(after_colon, delimiter, 1).try_cast(field.dataType)
        values.append(value.alias(field.name))
    return values
