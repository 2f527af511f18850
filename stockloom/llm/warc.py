"""Reading and writing web pages as WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so it can be read independently by byte range. The captures
table, committed by Spark, is the manifest of a collection's archives; it never lists files written
by failed task attempts.
"""

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockloom.llm.expressions import text_or_empty
from stockloom.llm.task_files import (
    append_gzip_member,
    unique_attempt_filename,
    create,
    open_random_access,
    read_gzip_member,
)
from stockloom.llm.tokens import batch_by_size
from stockloom.operators.keyed import null_safe_join
from stockloom.sources import files
from stockloom.sources.scratch import materialize

READ_SPAN_BYTES = 2**18
_BATCH_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _record_id(page: dict, digest: str, date: str) -> str:
    record_key = f"{page['page_id']} {date} {digest} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, record_key).urn}>"


def _format_record(page: dict, date: str) -> bytes:
    digest = b32encode(page["digest"]).decode()
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(warc_headers["Content-Length"])]
    )
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "record_type": warc_headers["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to,
    }


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify pages by digest as responses (with ``payload``) or revisits (with ``original``)."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
    )
    digests = materialize(
        hashed_pages.drop("payload").where(F.col("size") >= min_revisit_bytes)
    )
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    groups = digests.groupBy("digest").agg(
        F.min(page_ref).alias("original"), F.count("*").alias("n")
    )
    duplicate_groups = groups.where(
        (F.col("n") > 1) & F.col("original").isNotNull()
    ).drop("n")
    duplicates = null_safe_join(digests, duplicate_groups, ["digest"])
    revisits = materialize(
        duplicates.where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
    )
    responses = null_safe_join(
        hashed_pages, revisits, ["page_id", "digest"], "left_anti"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``pages(page_id, url, html)`` to a new collection.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest ID
    become responses and the rest become revisits. Within such a group, rows with a null ID are
    responses only if all IDs are null. Null HTML is written as an empty payload. Other columns are
    ignored, and empty input produces an empty collection.
    Returns the captures table: ``page_id``, ``url``, ``archive``, ``offset``, ``length``.
    """
    spark = pages.sparkSession
    root_uri = files.as_uri(spark, folder)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        archive = f"{unique_attempt_filename()}.warc.gz"
        with create(f"{root_uri}/archives/{archive}") as stream:
            for batch in chain([first_batch], batches):
                captures = batch.to_pylist()
                for page in captures:
                    offset, length = append_gzip_member(
                        stream, _format_record(page, date)
                    )
                    page.update(archive=archive, offset=offset, length=length)
                yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)

    schema = from_arrow_schema(_CAPTURE_SCHEMA)
    records = _plan_records(pages, min_revisit_bytes)
    records.mapInArrow(write_partition, schema).write.parquet(f"{folder}/captures")
    return spark.read.schema(schema).parquet(f"{folder}/captures")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read and parse the record in each capture's byte range, raising on a payload digest mismatch.

    A revisit has a null ``payload`` but carries the size and digest of the payload it ``refers_to``.
    """
    root_uri = files.as_uri(captures.sparkSession, folder)

    def iter_records(rows: list[dict]) -> Iterator[dict]:
        for archive, archive_rows in groupby(rows, lambda row: row["archive"]):
            with open_random_access(f"{root_uri}/archives/{archive}") as file:
                for row in archive_rows:
                    record = read_gzip_member(file, row["offset"], row["length"])
                    yield _parse_record(record) | {"url": row["url"]}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_by_size(batch["length"].to_numpy(), _BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(
                    list(iter_records(batch[row_slice].to_pylist())), _RECORD_SCHEMA
                )

    byte_ranges = captures.select("url", "archive", "offset", "length")
    # Set the partition count explicitly, or Spark would size tasks by these narrow rows rather than
    # by the bytes they reference.
    n_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = byte_ranges.repartition(
        n_partitions, "archive", F.floor(F.col("offset") / READ_SPAN_BYTES)
    )
    sorted_ranges = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``page_id``, ``url`` and ``html`` from WARC records.

    ``html`` is null for a revisit whose response is missing from ``records``.
    """
    responses = records.where(F.col("record_type") == "response").select(
        "payload_digest", "payload"
    )
    payloads = responses.dropDuplicates(["payload_digest"])
    joined = null_safe_join(
        records.drop("payload"), payloads, ["payload_digest"], "left"
    )
    return joined.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )
