"""Parse the JSON payloads of records."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    is_valid_utf8,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from climalert.functions.plain_json import parse_plain_object, split_plain_json
from climalert.functions.strict_json import parse_object

ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")


def with_payload(
    records: DataFrame, schema: StructType, present: Sequence[str] = ()
) -> DataFrame:
    """Add ``payload``: the value parsed with ``schema``; null if not a single UTF-8 JSON object."""
    tokens, plain_payload, payload = _payload_parse_steps(schema, tuple(present))
    staged = records.withColumn("payload", tokens).withColumn("payload", plain_payload)
    return with_column_computed_once(staged, "payload", payload)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a column's full expression into each filter, which would re-parse
    every value once per filter. Wrapping the column in a generator blocks the pushdown.
    """
    return df.withColumn(name, value).withColumn(name, explode_outer(array(name)))


def undecodable_reason() -> Column:
    """Return ``null_value`` or ``bad_utf8`` if the value cannot be decoded as text, else null."""
    value = col("msg_value")
    is_invalid_utf8 = ~is_valid_utf8(value.cast("string"))
    return when(value.isNull(), "null_value").when(is_invalid_utf8, "bad_utf8")


def no_payload_reason() -> Column:
    """Return the parse failure reason for a record whose ``payload`` is null."""
    return undecodable_reason().otherwise("bad_json")


def retry_fingerprint() -> Column:
    """Return a hash of the key and value for deduplicating retries, or null if either is null."""
    key = col("msg_key")
    length_prefix = concat(octet_length(key).cast("string"), lit(":")).cast("binary")
    return unhex(sha2(concat(length_prefix, key, col("msg_value")), 256))


@cache
def _payload_parse_steps(
    schema: StructType, present: tuple[str, ...]
) -> tuple[Column, Column, Column]:
    """Build the parsing expressions. Each step reads the previous step's output as ``payload``.

    Cached because building them takes about a thousand JVM calls.
    """
    value = col("msg_value")
    previous = col("payload")
    parsed = when(previous.isNull(), parse_object(value, schema, present)).otherwise(
        previous
    )
    return (
        split_plain_json(value, schema),
        parse_plain_object(previous, schema, present),
        parsed,
    )
