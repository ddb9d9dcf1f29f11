"""Convert web pages to and from WARC records, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from climalert.llm.common.tasks import text_or_empty
from climalert.llm.warc.writer import serialize_record
from climalert.scaling.lookups import Lookup
from climalert.sources.files import materialize

MIN_REVISIT_BYTES = 100

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Serialize each ``page_id, url, html`` row as a binary ``record`` for ``write_archives``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is a response, and the rest are revisits that refer to it. Smaller payloads are always
    responses.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and whitespace in a url is percent-encoded. Null page ids sort last, and rows
    tied for the lowest id are all responses. Empty input produces no records, and other columns
    are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", _target_uri(col("url")).alias("url"), payload.alias("payload")
    )
    pages = pages.withColumn("digest", sha2("payload", 256)).withColumn(
        "id", _record_id()
    )
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "id")
    originals = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = col("copies").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("id"),
        "WARC-Date": lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.id")),
        _PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_headers = format_string(_HTTP_HEAD, octet_length("payload")).cast("binary")
    block = when(is_revisit, http_headers).otherwise(concat(http_headers, "payload"))
    pages_with_originals = Lookup.measured(originals).join_to(pages, ["digest"], "left")
    return pages_with_originals.select(serialize_record(fields, block).alias("record"))


def restore_pages(records: DataFrame, content: Column | None = None) -> DataFrame:
    """Return one row per response or revisit from ``read_archives``, with its full ``content``.

    The other columns are ``page_id``, ``url``, ``record_type`` and ``refers_to`` (the page id of a
    revisit's original response). ``content`` is the payload, or the given expression over it, and
    is evaluated before any materialization or shuffle. If a revisit's response is missing, both
    ``content`` and ``refers_to`` are null.
    """
    is_response = col("record_type") == "response"
    response_id = when(is_response, col("record_id")).otherwise(
        col("fields")["warc-refers-to"]
    )
    captures = records.where(col("record_type").isin("response", "revisit")).select(
        col("fields")[_PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        "url",
        "record_type",
        response_id.alias("id"),
        (col("payload") if content is None else content).alias("content"),
    )
    captures = materialize(captures)
    responses = captures.where(is_response)
    revisits = captures.where(~is_response).drop("content")
    originals = (
        responses.join(revisits.select("id").distinct(), "id", "left_semi")
        .select("id", col("page_id").alias("refers_to"), "content")
        .dropDuplicates(["id"])
    )
    resolved_revisits = Lookup(originals, small=False).join_to(revisits, ["id"], "left")
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).drop("id")


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same references."""
    name_hash = md5(concat_ws(" ", "page_id", "url", "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
