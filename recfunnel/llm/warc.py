"""Read and write payload-deduplicated web archives (WARC 1.1), and resolve their revisit records.

File I/O goes through Spark's built-in readers and writers, so archives can be on any file system that Spark supports,
and output from failed tasks is never committed.
"""

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from hashlib import sha1
from itertools import batched
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    octet_length,
    regexp_replace,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recfunnel.llm.corpus import join_side_table, null_to_empty, materialize_to_storage
from recfunnel.operators.joins import lookup_join
from recfunnel.sources.files import list_names, rename
from recfunnel.workspace import pin

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload_bytes long, payload binary"
)

# Number of records per Arrow batch passed between Python and Spark.
RECORDS_PER_BATCH = 256

# Rename concurrently: a large crawl has a million archives, and each rename blocks on the file system.
MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to gzipped archives in a new ``output_dir``.

    Payloads of at least ``min_bytes`` are deduplicated: the page with the smallest id becomes the response record and
    the others become revisit records. Only headers are shuffled to find duplicates. ``html`` may be string or binary.

    A null ``html`` is written as an empty payload, and large payloads are not truncated. A null ``url`` becomes
    ``about:blank``, and characters that are invalid in a header are percent-encoded. Null ids sort last, and ties are
    broken by URL. Duplicate rows produce identical records, and empty input produces none. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce("url", lit("about:blank"))
    captures = pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    captures = captures.withColumn("digest", unhex(F.sha1("payload")))
    captures = captures.withColumn("record_id", _record_id(captured_at))

    headers = pin(captures.where(octet_length("payload") >= min_bytes).drop("payload"))
    records = join_side_table(
        captures, pin(_find_revisits(headers)), "record_id", "left"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), RECORDS_PER_BATCH):
                rows = batch.slice(offset, RECORDS_PER_BATCH).to_pylist()
                members = [
                    gzip.compress(_serialize_record(row, date), 1, mtime=0)
                    for row in rows
                ]
                # Spark appends the NUL line separator to every row. It restores the trailing zero byte of a gzip
                # member of up to 16 MB, and acts as padding after any member that doesn't end in zero.
                yield pa.record_batch(
                    [[member.removesuffix(b"\0") for member in members]], ["member"]
                )

    members = records.mapInArrow(compress_records, "member binary").select(
        col("member").cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_archive_files(pages.sparkSession, output_dir)


def deduplicate_archives(
    spark: SparkSession,
    path: str,
    output_dir: str,
    captured_at: datetime,
    min_bytes: int = 0,
) -> DataFrame:
    """Merge the archives at ``path``, which may span many crawls, into a new ``output_dir``, deduplicating payloads.

    Revisits are resolved across all input archives, and records are rewritten by ``write_archives`` with new headers.
    Returns the unresolved revisits, whose response is not in any archive. They have no payload and are not written.
    """
    records = resolve_revisits(read_archives(spark, path))
    write_archives(
        records.where("resolved").withColumnRenamed("payload", "html"),
        output_dir,
        captured_at,
        min_bytes,
    )
    return records.where(~col("resolved")).select(
        "archive", "record_id", "page_id", "url", "payload_digest"
    )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records of the plain or gzipped archives at ``path`` as ``RECORD_SCHEMA`` rows.

    A response's digest is recomputed from its payload, while a revisit keeps its declared digest and has no payload.
    Each archive is loaded whole by one task and must be under 2 GB. A corrupt archive raises an error with its path.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in batched(
                    _parse_captures(archive, content.as_py(), with_payloads),
                    RECORDS_PER_BATCH,
                ):
                    yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_archives, schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` and ``payload_bytes`` from a response with the same digest.

    ``records`` is the output of ``read_archives``. The response with the smallest page id, then record id, is used, and
    ``refers_to`` is its page id. A revisit with no match has ``resolved`` set to false and a null payload. Responses
    pass through unchanged, and only those referenced by a revisit are grouped by digest.
    """
    records = materialize_to_storage(
        records.select(StructType.fromDDL(RECORD_SCHEMA).names), "records"
    )
    is_response = col("record_type") == "response"
    original = min_by(
        struct("page_id", "payload_bytes", "payload"), _precedence_key("record_id")
    )
    revisit_digests = pin(
        records.where(~is_response).select("payload_digest").distinct()
    )
    originals = join_side_table(
        records.where(is_response), revisit_digests, "payload_digest", "left_semi"
    )
    originals = originals.groupBy("payload_digest").agg(original.alias("original"))
    revisits = lookup_join(
        records.where(~is_response), originals, "payload_digest"
    ).withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "payload": col("original.payload"),
            "refers_to": col("original.page_id"),
            "resolved": isnotnull("original"),
        }
    )
    responses = records.where(is_response).withColumns(
        {"refers_to": lit(None), "resolved": lit(True)}
    )
    return revisits.drop("original").unionByName(responses)


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the part files from Spark's text writer to the ``.warc.gz`` extension that WARC readers expect."""

    def rename_part(name: str) -> None:
        rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as executor:
        list(executor.map(rename_part, list_names(spark, f"{output_dir}/part-*.txt")))


def _precedence_key(*tiebreakers: str) -> Column:
    return struct(isnull("page_id"), "page_id", *tiebreakers)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the ``record_id``, ``original_id`` and ``original_url`` of each record with a duplicate payload."""
    first_record = F.min(_precedence_key("url", "record_id")).alias("first")
    originals = headers.groupBy("digest").agg(first_record, count("*").alias("n"))
    originals = originals.where(col("n") > 1).select(
        "digest",
        col("first.record_id").alias("original_id"),
        col("first.url").alias("original_url"),
    )
    duplicates = lookup_join(
        headers,
        originals,
        "digest",
        "inner",
        where=col("record_id") != col("original_id"),
    )
    return duplicates.select("record_id", "original_id", "original_url").distinct()


def _record_id(captured_at: datetime) -> Column:
    """Build a name-based UUID that differs for each capture time and is stable across task retries."""
    parts = (
        lit(captured_at.isoformat()),
        null_to_empty(col("page_id").cast("string")),
        F.hex("digest"),
        "url",
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(
        md5(concat_ws(" ", *parts)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(row: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["original_id"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(row['digest']).decode()}",
        "WARC-Page-ID": row["page_id"],
    }
    block = HTTP_HEADER_TEMPLATE % len(row["payload"])
    if row["original_id"]:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = row["original_id"]
        fields["WARC-Refers-To-Target-URI"] = quote(
            row["original_url"], safe=punctuation
        )
        fields["WARC-Refers-To-Date"] = date
    else:
        block += row["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)


def _parse_captures(
    archive: str, content: bytes, with_payloads: bool
) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        for fields, block in _split_records(stream):
            if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
                continue
            page_id = fields.get("warc-page-id", "")
            row = {
                "archive": archive,
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "payload_digest": fields.get("warc-payload-digest", "")
                .rpartition(":")[2]
                .upper()
                or None,
                "refers_to_record": fields.get("warc-refers-to"),
            }
            if record_type == "response":
                is_http = fields.get("content-type", "").startswith("application/http")
                payload = block.partition(b"\r\n\r\n")[2] if is_http else block
                row["payload_digest"] = b32encode(sha1(payload).digest()).decode()
                row |= {
                    "payload_bytes": len(payload),
                    "payload": payload if with_payloads else None,
                }
            yield row
    except (EOFError, KeyError, OSError, ValueError) as error:
        raise ValueError(f"{archive} is damaged: {error!r}") from error


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block. Blocks are read by Content-Length, so they may contain any bytes."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record has no version line")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        if len(block := stream.read(length)) != length:
            raise EOFError("a record is cut off")
        yield fields, block
