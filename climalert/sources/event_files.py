"""Read and write folders of CSV event files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    replace,
    row_number,
    sha2,
    substring_index,
    url_decode,
    when,
)

from climalert.functions.numbers import floor_to
from climalert.scaling.lookups import Lookup, is_broadcastable
from climalert.schemas import EVENT_COLUMNS
from climalert.sources import files

LINES_PER_CHUNK = 1_000_000

# Spark's CSV parser silently repairs badly quoted fields and keeps no raw text to quarantine.
# Disabling quoting and using a delimiter that cannot occur in a line returns each line unchanged.
_RAW_LINE_OPTIONS = {"header": True, "sep": "\r", "quote": ""}

_CHUNK_PATH_PATTERN = r"/piece=([0-9a-f]{64})@-?\d+/[^/]*\z"

# Lookup table from digest to file name. The leading underscore hides it from event readers.
_NAMES_FOLDER = "_names"
_NARROW_ROW_BYTES = 64


def stream_event_lines(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a folder as ``file_name`` and ``line_text`` rows, skipping headers and blank lines.

    Chunks written by ``write_event_files`` are mapped back to their original file name.
    """
    reader = files.create_file_stream_reader(
        spark, "line_text string", files_per_trigger
    )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    lines = reader.csv(folder, **_RAW_LINE_OPTIONS).select(
        path.alias("path"), "line_text"
    )
    file_name = substring_index("path", "/", -1)
    if files.exists(spark, f"{folder}/{_NAMES_FOLDER}"):
        names_df = spark.read.schema("digest string, name string").parquet(
            f"{folder}/{_NAMES_FOLDER}/part*"
        )
        weighted_row_count = (
            names_df.agg(F.sum(1 + octet_length("name") / _NARROW_ROW_BYTES)).first()[0]
            or 0
        )
        lines = lines.withColumn(
            "digest", regexp_extract("path", _CHUNK_PATH_PATTERN, 1)
        )
        lines = Lookup(names_df, is_broadcastable(weighted_row_count)).join_to(
            lines, ["digest"], "left"
        )
        file_name = coalesce("name", file_name)
    return lines.select(file_name.alias("file_name"), "line_text")


def write_event_files(
    lines: DataFrame, folder: str, piece_size: int = LINES_PER_CHUNK
) -> None:
    """Write numbered lines back out as CSV files. The target folder must not already exist.

    Each file is split into chunks stored as ``piece=<file name digest>@<first line>`` partitions,
    so file names may have any length and any characters. Each chunk has the header and at most
    ``piece_size`` lines, so that no single task has to write a very large file.
    """
    first_line = floor_to(col("line_no"), piece_size).cast("string")
    digest = sha2("file_name", 256)
    chunk_id = concat_ws("@", digest, first_line)
    is_chunk_start = (
        row_number().over(Window.partitionBy("piece").orderBy("line_no")) == 1
    )
    header = when(is_chunk_start, ",".join(EVENT_COLUMNS))
    (
        lines.where(col("line_no") != 1)
        .withColumn("piece", chunk_id)
        .withColumn("text", concat_ws("\n", header, "line_text"))
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "text")
        .write.partitionBy("piece")
        .text(folder)
    )
    names_df = lines.select(digest.alias("digest"), col("file_name").alias("name"))
    names_df.distinct().write.parquet(f"{folder}/{_NAMES_FOLDER}")
