"""Parse device events from CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv, lit, nullif, when

from climalert.functions.numbers import parse_integer
from climalert.functions.times import exact_time
from climalert.operators.payloads import with_column_computed_once
from climalert.schemas import RAW_EVENT_SCHEMA, EVENT_COLUMNS

# A cell is either fully quoted, with quotes escaped as "", or contains no quotes.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = r"\A" + ",".join([_CELL_PATTERN] * len(EVENT_COLUMNS)) + r"\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``event_time`` and ``event_value``, plus a ``reason`` for malformed lines.

    A valid line has exactly three correctly quoted cells and a valid timestamp. An invalid ID is
    parsed as null.
    """
    line, cells = col("line_text"), col("cells")
    parsed_cells = when(
        line.rlike(_VALID_LINE_PATTERN),
        from_csv(line, RAW_EVENT_SCHEMA, {"escape": '"'}),
    )
    parsed = with_column_computed_once(lines, "cells", parsed_cells)
    parsed = with_column_computed_once(
        parsed, "event_time", exact_time(cells["event_time"])
    )
    reason = when(cells.isNull(), "bad_cells").when(
        col("event_time").isNull(), "bad_time"
    )
    return parsed.select(
        *lines.columns,
        parse_integer(cells["id"]).alias("id"),
        "event_time",
        nullif(cells["value"], lit("")).alias("event_value"),
        reason.alias("reason"),
    )
