"""Read WARC files in parallel splits, validating record boundaries against the record chain.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so each
task only reports candidate offsets and their successors. Valid records are those reachable from
offset 0. Pointer jumping finds them in a logarithmic number of steps: first within each split, then
across a file's splits using Spark joins. Payloads are read after the boundaries are resolved and
are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from climalert.llm.common.tasks import SLICE_BYTES, distribute_package
from climalert.llm.warc.records import BLANK_LINE, Record, Span, resolve_filesystem
from climalert.scaling.chains import find_reachable
from climalert.sources.files import Workspace, materialize

SPLIT_BYTES = 2 * 2**20
TASK_BYTES = 64 * 2**20

_RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("stored_bytes", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
    ]
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain ends before the end of the file."""


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Recursively read ``*.warc`` and ``*.warc.gz`` files at ``path``, one row per record.

    ``file``, ``offset`` and ``stored_bytes`` locate the record; ``fields`` holds its headers with
    lowercase names. HTTP messages are split into ``http_headers`` and the raw body in ``payload``;
    for other records, ``payload`` is the whole block. Records may span multiple splits. Empty files
    and directories without archives produce no rows.

    A corrupt file raises ``CorruptArchiveError``. If ``salvage`` is set, the records preceding the
    corruption are returned instead.
    """
    distribute_package(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(path).select(col("path").alias("file"), "length")
    with Workspace(spark) as workspace:
        files = workspace.store(files.where(col("length") > 0))
        total_bytes, max_file_bytes = (
            size or 1 for size in files.agg(F.sum("length"), F.max("length")).first()
        )
        tasks = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
        )
        candidates = workspace.store(find_candidate_records(files, split_bytes, tasks))
        spans = materialize(
            _resolve_valid_spans(
                candidates, math.ceil(max_file_bytes / split_bytes), workspace
            )
        )
        if not salvage:
            _validate_record_chains(files, spans)
    spans = spans.repartition(tasks, "file", "start")
    return spans.mapInArrow(_read_spans, from_arrow_schema(_RECORD_SCHEMA))


def find_candidate_records(files: DataFrame, split_bytes: int, tasks: int) -> DataFrame:
    """Scan splits for candidate records and return their ``file``, ``offset`` and ``successor``.

    ``exit`` is the offset at which the candidate's chain leaves its split or terminates.
    """
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits = files.withColumn("start", explode(starts)).select(
        "file", "start", least(col("start") + split_bytes, "length").alias("end")
    )
    schema = "file string, offset long, successor long, exit long"
    return splits.repartition(tasks, "file", "start").mapInArrow(_scan_splits, schema)


def _resolve_valid_spans(
    candidates: DataFrame, max_splits: int, workspace: Workspace
) -> DataFrame:
    """Return one ``file``, ``start``, ``end`` span of valid records per split that has any."""
    entry_points = candidates.select(
        "file", explode(array("exit", lit(0))).alias("offset")
    )
    links = candidates.join(
        entry_points.distinct(), ["file", "offset"], "left_semi"
    ).selectExpr(
        "file", "offset AS node", "exit AS end", "exit AS jump", "offset = 0 AS reached"
    )
    return find_reachable(links, ["file"], max_splits, workspace).withColumnRenamed(
        "node", "start"
    )


def _validate_record_chains(files: DataFrame, spans: DataFrame) -> None:
    chain_ends = files.join(
        spans.groupBy("file").agg(F.max("end").alias("end")), "file", "left"
    )
    if corrupt := chain_ends.where(~col("end").eqNullSafe(col("length"))).first():
        raise CorruptArchiveError(
            f"{corrupt.file} has no intact record at offset {corrupt.end or 0}"
        )


def _iter_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Span]]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = resolve_filesystem(row["file"])
            with filesystem.open_input_file(path) as source:
                yield row["file"], Span(source, row["start"], row["end"])


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, span in _iter_spans(batches):
        if not (candidates := list(span.candidates())):
            continue
        offsets, successors = np.array(candidates, np.int64).T
        pointers = np.searchsorted(offsets, successors).clip(max=len(candidates) - 1)
        pointers = np.where(
            offsets[pointers] == successors, pointers, np.arange(len(candidates))
        )
        while (pointers != pointers[pointers]).any():
            pointers = pointers[pointers]
        columns = [
            pa.repeat(file, len(candidates)),
            offsets,
            successors,
            successors[pointers],
        ]
        yield pa.record_batch(columns, ["file", "offset", "successor", "exit"])


def _read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file, span in _iter_spans(batches):
        for offset, stored_bytes, record in span.records():
            rows.append((file, offset, stored_bytes, *_record_to_row(record)))
            buffered_bytes += stored_bytes + len(record.block)
            if buffered_bytes >= SLICE_BYTES:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _record_to_row(record: Record) -> tuple:
    fields, payload, http_headers = *record, None
    if fields.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = payload.partition(BLANK_LINE)
        http_headers = header_bytes.decode(errors="replace")
    field_values = (
        fields.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri")
    )
    return *field_values, list(fields.items()), http_headers, payload
