"""Write records to WARC archives, one file per task."""

import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, octet_length

from climalert.llm.common.tasks import distribute_package
from climalert.llm.common.words import as_list
from climalert.llm.warc.records import BLANK_LINE, resolve_filesystem
from climalert.sources.files import make_folder, materialize


def serialize_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC 1.1 record, omitting null fields. Fields must not contain line breaks."""
    fields = {**fields, "Content-Length": octet_length(block)}
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(BLANK_LINE), block, lit(BLANK_LINE))


def write_archives(
    records: DataFrame, folder: str, gzip_level: int | None = 3
) -> DataFrame:
    """Write the binary ``record`` column to a shared folder and return ``file, records, bytes``.

    Each record is a separate gzip member, or is uncompressed if ``gzip_level`` is None. Each task
    writes to a hidden temporary file and renames it on completion. The final name depends only on
    this call and the partition ID, so task retries are idempotent.
    """
    spark = records.sparkSession
    distribute_package(spark)
    folder, write_id = make_folder(spark, folder), uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = chain.from_iterable(as_list(batch["record"]) for batch in batches)
        if (first := next(contents, None)) is None:
            return
        task = TaskContext.get()
        name = f"{write_id}-{task.partitionId():05d}.warc{'' if gzip_level is None else '.gz'}"
        filesystem, path = resolve_filesystem(folder)
        temp_path = f"{path}/.{name}.{task.taskAttemptId()}.open"
        count = 0
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=2**20
        ) as archive:
            for record in chain([first], contents):
                data = (
                    record
                    if gzip_level is None
                    else zlib.compress(record, gzip_level, 31)
                )
                archive.write(data)
                count += 1
            size = archive.tell()
        filesystem.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {"file": [f"{folder}/{name}"], "records": [count], "bytes": [size]}
        )

    manifest = records.select("record").mapInArrow(
        write_partition, "file string, records long, bytes long"
    )
    return materialize(manifest)
