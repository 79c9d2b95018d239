"""Lossless round-trip tests for WARC archives. The pages and corrupt files are synthetic."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from recfunnel.llm import corpus
from recfunnel.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.rows import with_conflicting_columns
from tests.support import collect_sorted_rows, utc

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def write_and_read_archives(spark, folder, rows, **write_kwargs):
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(folder),
        utc("10:00"),
        **write_kwargs,
    )
    return read_archives(spark, str(folder))


@pytest.mark.parametrize(
    ("min_bytes", "broadcast_bytes"), [(0, corpus.BROADCAST_BYTES), (4, 0)]
)
def test_payloads_round_trip_and_are_deduplicated(
    spark, tmp_path, monkeypatch, min_bytes, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    bodies = [
        None,
        "",
        "abc",
        "abc",
        WARC_LIKE_PAYLOAD,
        WARC_LIKE_PAYLOAD,
        "x" * 17_000_000,
        "after",
    ]
    bodies += ["<p>hot</p>" if i % 3 == 0 else f"<p>{i % 200}</p>" for i in range(600)]
    rows = [(i - 3, f"https://example.org/{i}", body) for i, body in enumerate(bodies)]
    records = write_and_read_archives(
        spark, tmp_path / "a", rows, min_bytes=min_bytes, records_per_file=50
    )

    canonical_ids, expected = {}, []
    for page_id, url, body in rows:
        payload = (body or "").encode()
        canonical_id = (
            canonical_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                url,
                payload,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    columns = [
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    resolved_df = resolve_revisits(records)
    assert collect_sorted_rows(resolved_df.select(columns)) == expected
    assert (
        records.filter("record_type = 'revisit' AND payload IS NOT NULL").count() == 0
    )
    record_by_page = dict(records.select("page_id", "record_id").collect()) | {
        None: None
    }
    assert all(
        record_by_page[page] == record
        for page, record in resolved_df.select(
            "refers_to", "refers_to_record"
        ).collect()
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "u", "a"), (2, "v", "a")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages, f"{tmp_path}/a", utc("10:00"))
    (archive,), records = tmp_path.glob("a/*.warc.gz"), []
    remaining = archive.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [record.split(b"\r\n")[1] for record in records] == [
        b"WARC-Type: response",
        b"WARC-Type: revisit",
    ]
    assert all(
        record.endswith(b"\r\n\r\n")
        and b"WARC-Date: 2025-06-01T10:00:00Z\r\n" in record
        for record in records
    )


def test_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (2, "b\r\nc: é", "a"),
        (2, "b\r\nc: é", "a"),
        (2, "z", "a"),
    ]
    resolved_df = resolve_revisits(write_and_read_archives(spark, tmp_path / "a", rows))
    assert collect_sorted_rows(resolved_df.select("page_id", "url", "refers_to")) == [
        (None, "about:blank", 2),
        *[(2, "b%0D%0Ac:%20%C3%A9", None)] * 2,
        (2, "z", 2),
    ]
    orphaned_df = resolve_revisits(resolved_df.filter("record_type = 'revisit'"))
    assert (
        collect_sorted_rows(orphaned_df.select("resolved", "payload"))
        == [(False, None)] * 2
    )
    assert (
        resolve_revisits(write_and_read_archives(spark, tmp_path / "empty", [])).count()
        == 0
    )


def test_deduplicates_payloads_across_crawls(spark, tmp_path):
    write_and_read_archives(
        spark,
        tmp_path / "crawl1",
        [(5, "a", "same"), (6, "b", "same"), (7, "c", "own")],
    )
    write_and_read_archives(
        spark, tmp_path / "crawl2", [(1, "d", "same"), (2, "e", None)]
    )
    orphan = b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:GONE\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "crawl2" / "orphan.warc").write_bytes(orphan)
    unresolved_df = deduplicate_archives(
        spark, f"{tmp_path}/crawl*", f"{tmp_path}/merged", utc("11:00")
    )
    assert collect_sorted_rows(unresolved_df.select("payload_digest")) == [("GONE",)]
    merged_df = read_archives(spark, f"{tmp_path}/merged").filter(
        "date = '2025-06-01T11:00:00Z'"
    )
    assert collect_sorted_rows(
        merged_df.select("page_id", "record_type", "payload")
    ) == [
        (1, "response", b"same"),
        (2, "response", b""),
        (5, "revisit", None),
        (6, "revisit", None),
        (7, "response", b"own"),
    ]


def test_reads_third_party_archives_and_reports_corrupt_file_name(spark, tmp_path):
    content = b"".join(
        b"WARC/1.0\r\nwarc-type: %s\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        % record_type
        for record_type in (b"warcinfo", b"response")
    )
    (tmp_path / "plain.warc").write_bytes(content)
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)).select("page_id", "payload")
    ) == [(None, b"hi")]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(content[:-5]))
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()
