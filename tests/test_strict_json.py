"""Test JSON decoding against Python's parser. All inputs, including corrupt ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from climalert.functions.plain_json import has_plain_layout
from climalert.functions.strict_json import infer_field_types
from climalert.operators.payloads import with_payload
from climalert.schemas import (
    READING_ALERT_PAYLOAD_SCHEMA,
    READING_PAYLOAD_SCHEMA,
    WINDOW_ALERT_PAYLOAD_SCHEMA,
)
from tests.support.building import encode_reading, create_records_df

LITERALS = (
    *(
        "0",
        "-0",
        "41",
        "-7",
        "2147483647",
        "2147483648",
        "-2147483649",
        "9223372036854775807",
    ),
    *(
        "9223372036854775808",
        "1" * 40,
        "30.0",
        "30.5",
        "3e1",
        "1E-2",
        "null",
        "true",
        "false",
    ),
    *(
        '""',
        '"41"',
        '"~41"',
        '"null"',
        '"{"',
        '"a:"',
        r'"\""',
        r'"\\"',
        r'"\u00fc\n"',
        '"Kühl"',
    ),
    *('" 41"', '" "', r'"\" "', r'"\\\" \\"', r'"\u0022 x"', '"\ufffd"', '"🌡"'),
    *(
        "[]",
        '[1, "]"]',
        "{}",
        '{"a": 1, "a": 2}',
        '{"start": "x", "end": 1, "end": "y"}',
    ),
    *("041", "+1", "1.", ".5", "NaN", "Infinity", "'a'", r'"\x"', '"\t"', "tru", ""),
)

EDGE_CASE_VALUES = (
    b'{"temperature": 41, "temperature": "x"}',
    b'{"temperature": "x", "temperature": 41}',
    b'{"\\u0074emperature": 41, "~humidity": 9, " humidity": 8, "": 1}',
    b'{\\"temperature": 41}',
    b' \r\n\t{"temperature" :\n41} \n',
    b'{"temperature": 41},{"end": true}',
    b'{"temperature": 41},{"end": true}]',
    b'{"temperature": 41}]',
    b'{"temperature": 41,}',
    b'{"temperature": 41} // note',
    b'\xef\xbb\xbf{"temperature": 41}',
    b'{"temperature": 41, "note": "\xed\xa0\x80"}',
    b'{"timestamp": "\\x, "temperature": 41}',
    b'{"timestamp": "a\n, "temperature": 41}',
    b'{"temperature": 41, "timestamp": "a\n}',
    b'{"temperature": 41, "timestamp": "\\x}',
    b'{"note": "' + b'\\"ab' * 20_000 + b'", "temperature": 41}',
    None,
)


def parse_strict_object(value: bytes | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(value.decode(), parse_constant=reject_constant)
    except (AttributeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def get_typed_value(value, data_type):
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: get_typed_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, StringType):
        return value if isinstance(value, str) else None
    if isinstance(data_type, DoubleType):
        return float(value) if type(value) in (int, float) else None
    limit = 2**31 if isinstance(data_type, IntegerType) else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def make_random_values(schema: StructType, count: int = 6000) -> list[bytes | None]:
    rng = random.Random(7)

    def generate_literal(data_type) -> str:
        if rng.random() < 0.12:
            return rng.choice(LITERALS)
        if not isinstance(data_type, StructType):
            return (
                '"text: {1}, 2"'
                if isinstance(data_type, StringType)
                else str(rng.randrange(-9, 99))
            )
        fields = (
            list(data_type)
            if rng.random() < 0.8
            else rng.choices(list(data_type), k=rng.randrange(6))
        )
        whitespace = rng.choice(("", " "))
        members = [
            f'"{field.name}":{whitespace}{generate_literal(field.dataType)}'
            for field in fields
        ]
        return "{" + f",{whitespace}".join(members) + "}"

    def corrupt(value: bytes) -> bytes:
        position = rng.randrange(len(value) + 1)
        insertion = rng.choice(
            (b"", b'"', b"\\", b",", b"}", b"{", b"]", b" ", b"\n", b"\xff")
        )
        return (
            value[:position]
            + insertion
            + rng.choice((value[position:], value[position + 1 :], b""))
        )

    values = [generate_literal(schema).encode() for _ in range(count)]
    return [
        *EDGE_CASE_VALUES,
        *(corrupt(value) if rng.random() < 0.3 else value for value in values),
    ]


@pytest.mark.parametrize(
    "schema",
    [READING_PAYLOAD_SCHEMA, WINDOW_ALERT_PAYLOAD_SCHEMA, READING_ALERT_PAYLOAD_SCHEMA],
)
def test_payloads_match_strict_parser(spark, schema):
    values = make_random_values(schema)
    rows = with_payload(create_records_df(spark, values), schema).toArrow().to_pylist()
    assert len(rows) == len(values)
    for row in rows:
        assert row["payload"] == get_typed_value(
            parse_strict_object(row["msg_value"]), schema
        ), row["msg_value"]


def test_field_types_match_strict_parser(spark):
    type_names = {type(None): "null", bool: "boolean", int: "integer", float: "decimal"}
    type_names |= {str: "string", list: "array", dict: "object"}
    records_df = create_records_df(spark, make_random_values(READING_PAYLOAD_SCHEMA))
    result_df = records_df.withColumn("fields", infer_field_types(col("msg_value")))
    for row in result_df.toArrow().to_pylist():
        parsed = parse_strict_object(row["msg_value"])
        if parsed is None:
            assert row["fields"] is None, row["msg_value"]
        else:
            field_types = sorted(
                (field["field_name"], field["json_type"]) for field in row["fields"]
            )
            assert field_types == sorted(
                (name, type_names[type(value)]) for name, value in parsed.items()
            )


def test_standard_payloads_use_fast_path(spark):
    records_df = create_records_df(
        spark, [encode_reading(0), encode_reading(0).replace(b'": ', b'":')]
    )
    is_plain_layout = has_plain_layout(col("msg_value"), READING_PAYLOAD_SCHEMA)
    assert records_df.where(is_plain_layout).count() == 2
