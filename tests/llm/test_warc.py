"""Test WARC archives with round trips and by parsing the files independently. All pages are synthetic."""

import gzip
import hashlib
import re
from collections import Counter

import pytest

from cinefold.llm import queries, warc
from tests.llm.corpus import collect_multiset, create_pages_df, read_table_rows

PAGES = [
    *(
        (i, f"http://site{i % 7}.example.org/é/{i}", f"<p>{i % 50:0120}")
        for i in range(120)
    ),
    *((i, "http://hot.example.org/", f"version {i}") for i in range(120, 180)),
    (180, "https://user@WWW.Example.com:443?b=2&a=1#top", None),
]


def test_report_matches_brute_force(spark, corpus_dir):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in read_table_rows(corpus_dir, "pages", "page_id", "html")
    ]
    expected = Counter()
    for page_id, payload in payloads:
        first_id = min(
            (
                other_id
                for other_id, body in payloads
                if body == payload and other_id is not None
            ),
            default=None,
        )
        record = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record
        ] += 1
    assert collect_multiset(queries.archive_report(spark, corpus_dir)) == expected


@pytest.fixture
def archive(spark, tmp_path, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    warc.write_archive(
        create_pages_df(spark, PAGES), str(tmp_path), entries_per_block=4
    )
    return tmp_path


def test_files_are_valid_warc_and_payloads_round_trip(spark, archive):
    records = []
    for file in (archive / "records").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(by_id), len(revisits)) == (len(PAGES), 70)
    assert all(
        by_id[record["WARC-Refers-To"]]["Page-ID"] == str(int(record["Page-ID"]) % 50)
        for record in revisits
    )

    captures_df = warc.list_captures(spark, str(archive))
    rows_by_page_id = {
        row.page_id: row
        for row in warc.read_records(captures_df, str(archive)).collect()
    }
    for page_id, url, html in PAGES:
        row = rows_by_page_id[page_id]
        assert (row.url, rows_by_page_id.get(row.refers_to, row).payload) == (
            url,
            (html or "").encode(),
        )


def test_lookups_return_exactly_the_matching_captures(spark, archive):
    def find_page_ids(*urls, by_prefix=False):
        urls_df = spark.createDataFrame([[url] for url in urls], "url string")
        captures_df = warc.find_captures(urls_df, str(archive), by_prefix)
        return sorted(
            row.page_id
            for row in warc.read_records(captures_df, str(archive)).collect()
        )

    assert spark.read.parquet(f"{archive}/index/shards").count() > 1
    missing_urls = "http://a.a", "http://z.z"
    lookup_urls = (
        PAGES[1][1],
        PAGES[1][1],
        "http://hot.example.org",
        "http://example.com/?a=1&b=2",
        *missing_urls,
    )
    assert find_page_ids(*lookup_urls) == [1, *range(120, 181)]
    assert find_page_ids(
        "http://site3.example.org", "http://site3.example.org/é/1", by_prefix=True
    ) == list(range(3, 120, 7))


def test_read_raises_on_corrupt_record(spark, archive):
    file = next((archive / "records").iterdir())
    data = bytearray(file.read_bytes())
    data[60] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="CRC check failed|decompressing|end-of-stream"):
        warc.read_records(
            warc.list_captures(spark, str(archive)), str(archive)
        ).collect()
