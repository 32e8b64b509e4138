"""Tests for writing, normalising and reading WARC archives. All pages and records are synthetic."""

import gzip
import zlib
from pathlib import Path

from featureloom.llm import warc
from featureloom.llm.warc_records import GZIP_WBITS, serialize_record
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"

RECORDS = [
    serialize_record({"WARC-Type": "warcinfo"}, b"software: test"),
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://a.test/\r\n"
    b"content-length: 19\r\n\r\n\r\n\r\nWARC/1.0\r\n\x00\xff\x1f\x8b\n\r\n\r\n",
    serialize_record({"WARC-Type": "resource"}, bytes(range(256)) * 20_000),
    serialize_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:elsewhere>"}, b""
    ),
]


def write_archives(folder, **contents: bytes):
    Path(folder.path, "in put").mkdir(parents=True)
    for name, content in contents.items():
        Path(folder.path, "in put", f"{name}.warc.gz").write_bytes(content)
    return warc.find_archives(folder / "in put")


def test_each_record_is_written_as_gzip_member_at_indexed_offset(folder):
    archives = write_archives(folder, whole=gzip.compress(b"".join(RECORDS)))
    for _ in range(2):
        (report,) = warc.normalise(archives.union(archives), folder / "out").collect()
    assert (report.records, report.error) == (len(RECORDS), None)

    content = Path(report.path.removeprefix("file:")).read_bytes()
    index = warc.read_index(folder / "out").orderBy("offset").collect()
    assert [
        zlib.decompress(content[e.offset :][: e.length], GZIP_WBITS) for e in index
    ] == RECORDS
    assert gzip.decompress(content) == b"".join(RECORDS)
    response = (
        None,
        "http://a.test/",
        "response",
        None,
        b"\r\n\r\nWARC/1.0\r\n\x00\xff\x1f\x8b\n",
    )
    dangling_revisit = (None, None, "revisit", None, None)
    assert_same_rows(warc.read_pages(folder / "out"), [response, dangling_revisit])


def test_recovers_complete_records_from_corrupt_archives(folder):
    # Three of these archives are deliberately corrupted.
    archives = write_archives(
        folder,
        cut=gzip.compress(b"".join(RECORDS))[:-2_000],
        empty=gzip.compress(b""),
        junk=gzip.compress(RECORDS[0] + b"junk"),
        members=b"".join(map(gzip.compress, RECORDS)),
        plain=RECORDS[0],
    )
    reports = warc.normalise(archives, folder / "out").orderBy("origin").collect()
    outcomes = [(report.records, report.error is not None) for report in reports]
    assert outcomes == [(2, True), (0, False), (1, True), (4, False), (0, True)]
    assert warc.read_index(folder / "out").count() == 7


def test_round_trip_preserves_pages(spark, folder):
    body = "é" * 50
    short_body = "x" * 99
    large_body = "<p>\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [
        (5, "u", body),
        (-2, "v", body),
        (-2, "v", body),
        (9, None, body),
        (None, "w", body),
    ]
    pages += [
        (3, "a b\r\nc", short_body),
        (4, "", short_body),
        (6, "n", None),
        (7, "e", ""),
        (8, "h", large_body),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages)
    ).repartition(2)
    archives = warc.write_archives(pages_df, folder / "whole", archive_bytes=1_000)
    assert archives.count() > 2
    warc.normalise(archives, folder / "out")

    expected = []
    for page_id, url, html in pages:
        record_type, original_id = (
            ("revisit", -2) if page_id in (5, 9) else ("response", None)
        )
        url = "a%20b%0D%0Ac" if page_id == 3 else url
        expected.append((page_id, url, record_type, original_id, (html or "").encode()))
    assert_same_rows(warc.read_pages(folder / "out", read_bytes=2_000), expected)


def test_empty_input_writes_no_archives(spark, folder):
    archives = warc.write_archives(make_df(spark, PAGES_SCHEMA, []), folder / "whole")
    assert warc.normalise(archives, folder / "out").collect() == []
    assert warc.read_pages(folder / "out").collect() == []
