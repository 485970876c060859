"""Read and write WARC 1.1 web archives, with payload deduplication and an index for lookups by URL.

An archive directory contains ``records`` (files in which each record is a gzip member), the Parquet table ``captures``
that lists the committed records, and their :mod:`cinefold.llm.capture_index` in ``index``.

Null HTML is stored as an empty payload, and payloads are never truncated. A page without a URL is archived as
``about:blank``, under the key shared by all malformed URLs. Every row produces a record: rows that tie for the smallest
id of a payload are all responses, and null ids sort last. An empty table produces an empty archive. Any other input
columns are ignored.
"""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cinefold.llm import shard_files
from cinefold.llm.batches import rows_to_batches, batches_to_rows
from cinefold.llm.capture_index import (
    ENTRIES_PER_BLOCK,
    INDEX_ENTRY_SCHEMA,
    lookup_entries,
    write_capture_index,
)
from cinefold.llm.rows import get_column_type
from cinefold.llm.urls import reversed_host_key
from cinefold.session import get_shuffle_partitions
from cinefold.sources.files import qualify_path
from cinefold.sources.scratch import materialize

# Payloads below this size are not deduplicated, because a revisit record would not save space.
MIN_REVISIT_BYTES = 100
# Reads are partitioned into byte ranges of this size, so adjacent records are read by the same task.
STRETCH_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def _build_header_block(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _encode_target_uri(url: str | None) -> str:
    """Format the URL as a header value, percent-encoding spaces and control characters."""
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )


def _encode_page_id(page: dict) -> str | None:
    return None if page["id"] is None else quote(str(page["id"]))


def _build_record_id(page: dict, digest: str) -> str:
    name = f"{_encode_target_uri(page['url'])} {_encode_page_id(page)} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit with only the HTTP header if it has an ``original``."""
    original = page["original"]
    digest = page["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _build_header_block("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": _encode_page_id(page),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": _encode_page_id(original),
        }
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header_block("WARC/1.1", fields) + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    """Parse a record into a ``RECORD_SCHEMA`` row. Raises if a response's payload has the wrong size or digest."""
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (size, digest) != (
        len(payload),
        hashlib.sha256(payload).hexdigest(),
    ):
        raise ValueError(f"The payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        fields.get(name) and unquote(fields[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    values = (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        size,
        digest,
        refers_to,
    )
    return dict(zip(RECORD_SCHEMA.names, (*values, payload if is_response else None)))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``size`` and ``digest``, and its ``original`` if a page with a lower id has the same payload."""
    pages = pages.withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)}
    )
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "url"))
    duplicates = pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        duplicates.agg(first.alias("original"), F.count("*").alias("count"))
        .where("count > 1")
        .drop("count")
    )
    is_revisit = ~F.col("id").eqNullSafe(F.col("original.id"))
    joined = pages.join(materialize(duplicates), "digest", "left")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    entries_per_block: int = ENTRIES_PER_BLOCK,
    compression_level: int = 3,
) -> None:
    """Archive and index ``(page_id, url, html)`` rows in a new directory. ``captured_at`` defaults to now.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets the response
    record, and its duplicates get revisit records that refer to it.
    """
    spark = pages.sparkSession
    archive_dir = qualify_path(spark, archive_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is None:
            return
        file_name, sink = shard_files.create(f"{archive_dir}/records", ".warc.gz")

        def write_record(page: dict) -> dict:
            gzip_member = gzip.compress(
                _serialize_record(page, warc_date), compression_level, mtime=0
            )
            location = {
                "file": file_name,
                "offset": sink.tell(),
                "length": sink.write(gzip_member),
            }
            return {"key": page["key"], **location, "id": page["id"]}

        with sink:
            yield from rows_to_batches(
                map(write_record, batches_to_rows(chain([first_batch], batches))),
                INDEX_ENTRY_SCHEMA.append(first_batch.field("id")),
            )

    rows = pages.select(
        F.col("page_id").alias("id"),
        F.col("url").cast("string").alias("url"),
        reversed_host_key(F.col("url")).alias("key"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    schema = f"key string, file string, offset long, length long, id {get_column_type(rows, 'id')}"
    _with_originals(rows, min_revisit_bytes).mapInArrow(
        write_shard, schema
    ).write.parquet(f"{archive_dir}/captures")
    write_capture_index(
        list_captures(spark, archive_dir), f"{archive_dir}/index", entries_per_block
    )


def list_captures(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the location of every record, for a full scan of the archive."""
    return spark.read.parquet(f"{archive_dir}/captures")


def find_captures(
    urls: DataFrame, archive_dir: str, by_prefix: bool = False
) -> DataFrame:
    """Look up all record locations for each ``url`` in the index, treating it as a URL prefix if ``by_prefix``."""
    keys = urls.select(reversed_host_key(F.col("url")).alias("key"))
    return lookup_entries(
        keys, f"{qualify_path(urls.sparkSession, archive_dir)}/index", by_prefix
    )


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records at the given locations with range reads, and verify their digests.

    Returns ``page_id``, ``url``, ``record_type``, the ``payload_bytes`` and ``payload_digest`` of the full payload,
    the page that a revisit ``refers_to``, and a response's ``payload``.
    """
    spark = captures.sparkSession
    archive_dir = qualify_path(spark, archive_dir)

    def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for file_name, locations in groupby(
            batches_to_rows(batches), itemgetter("file")
        ):
            with shard_files.open_file(f"{archive_dir}/records", file_name) as file:
                for location in locations:
                    yield _parse_record(
                        gzip.decompress(
                            file.read_at(location["length"], location["offset"])
                        )
                    )

    records = (
        captures.select("file", "offset", "length")
        .repartition(
            get_shuffle_partitions(spark), "file", F.expr(f"offset div {STRETCH_BYTES}")
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            lambda batches: rows_to_batches(read_rows(batches), RECORD_SCHEMA),
            from_arrow_schema(RECORD_SCHEMA),
        )
    )
    id_type = get_column_type(list_captures(spark, archive_dir), "id")
    typed_records = records.withColumns(
        {name: F.col(name).cast(id_type) for name in ("id", "refers_to")}
    )
    return typed_records.withColumnRenamed("id", "page_id")
