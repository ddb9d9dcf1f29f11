"""Strict parsing of JSON objects.

``from_json`` alone is too permissive for device payloads: it ignores trailing content, coerces
numbers to strings, and keeps the earlier value when a duplicate key has the wrong type. This module
requires exactly one object in valid UTF-8, uses the last value of a duplicate key, and sets a field
of the wrong type to null without affecting the others.

To get this behaviour from Spark's parser, every field is read as a string, which cannot fail.
Before parsing, a space is inserted after each quote not preceded by a backslash. It is ignored
after a closing quote; after an opening quote it marks a string, distinguishing ``"41"`` from ``41``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    replace,
    reverse,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_MARKER = " "
_SENTINEL_FIELD = "end"
_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxNumLen": "100000",
}


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_object(
    value: Column, schema: StructType, presence_fields: Sequence[str] = ()
) -> Column:
    """Parse the schema's fields into a struct, or return null unless the value is one JSON object.

    Each name in ``presence_fields`` adds a ``has_<name>`` flag, true if its raw value is not null.
    """

    def convert(raw: Column) -> Column:
        flags = [
            raw[_STRING_MARKER + name].isNotNull().alias(f"has_{name}")
            for name in presence_fields
        ]
        return struct(*_cast_fields(raw, schema), *flags)

    return _parse_single_value(
        value, _to_string_schema(schema).add(_SENTINEL_FIELD, StringType()), convert
    )


def infer_field_types(value: Column) -> Column:
    """Return ``field_name`` and ``json_type`` per top-level field, or null if not one object."""

    def convert(raw: Column) -> Column:
        names = reverse(map_keys(raw))
        values = reverse(map_values(raw))

        def describe_field(name: Column) -> Column:
            last_value = element_at(values, array_position(names, name).cast("int"))
            json_type = _evaluate_once(last_value, _infer_json_type)
            return struct(
                _strip_marker(name).alias("field_name"), json_type.alias("json_type")
            )

        return transform(array_distinct(names), describe_field)

    return _parse_single_value(value, MapType(StringType(), StringType()), convert)


def _parse_single_value(
    value: Column, data_type: DataType, convert: Callable[[Column], Column]
) -> Column:
    """Parse the input as ``[<value>, <sentinel>]`` to verify that it is exactly one JSON value.

    The sentinel's key has no string marker, so a payload cannot spoof it. The array is wrapped in
    an object because the parser otherwise does not report errors it has recovered from.
    """
    marked = replace(decode_utf8(value), lit('"'), lit(f'"{_STRING_MARKER}'))
    marked = replace(marked, lit(f'\\"{_STRING_MARKER}'), lit('\\"'))
    wrapped = concat(
        lit('{"items":['), marked, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    schema = StructType().add("items", ArrayType(data_type)).add("broken", StringType())

    def unwrap(parsed: Column) -> Column:
        payload = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        is_valid = (
            parsed["broken"].isNull()
            & payload.isNotNull()
            & sentinel[_SENTINEL_FIELD].isNotNull()
        )
        return when(is_valid, convert(payload))

    return _evaluate_once(from_json(wrapped, schema, _PARSER_OPTIONS), unwrap)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a value once for ``func``, as Spark does not reuse subexpressions in conditionals."""
    return get(transform(array(value), func), 0)


def _to_string_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(_STRING_MARKER + name, StringType()) for name in schema.names]
    )


def _cast_fields(raw: Column, schema: StructType) -> list[Column]:
    return [
        _cast_value(raw[_STRING_MARKER + field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _cast_value(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(raw.startswith(_STRING_MARKER), _strip_marker(raw))
    if isinstance(data_type, StructType):
        nested = from_json(raw, _to_string_schema(data_type), _PARSER_OPTIONS)
        typed = _evaluate_once(
            nested, lambda fields: struct(*_cast_fields(fields, data_type))
        )
        return when(raw.startswith("{"), typed)
    pattern = _NUMBER_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN
    return when(raw.rlike(pattern), raw.try_cast(data_type))


def _strip_marker(raw: Column) -> Column:
    return substr(raw, lit(len(_STRING_MARKER) + 1))


def _infer_json_type(raw: Column) -> Column:
    return (
        when(raw.isNull(), "null")
        .when(raw.startswith(_STRING_MARKER), "string")
        .when(raw.rlike(_INTEGER_PATTERN), "integer")
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .when(raw.isin("true", "false"), "boolean")
        .otherwise("decimal")
    )
