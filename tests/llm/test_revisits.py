"""Tests for WARC reading and revisit resolution. All records, valid or corrupt, are synthetic."""

import gzip
from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from plantfeed.llm.revisits import canonical_url, resolve_revisits
from plantfeed.llm.warc import parse_records, read_warc
from plantfeed.session import overriding
from tests.llm.support import table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_sorted_rows

START = datetime(2025, 3, 9)
BINARY_PAYLOAD = b"\xff\x00\xc3\r\n\r\nWARC/1.1\r\n\xe2\x82"


def _make_warc_record(warc_type, record_id, url, offset_seconds, block, fields=()):
    date = (
        "soon"
        if offset_seconds is None
        else f"{START + timedelta(seconds=offset_seconds):%FT%TZ}"
    )
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Date: {date}",
    ]
    lines += [
        f"WARC-Target-URI: {url}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block


def _make_response_record(
    record_id, url, offset_seconds, *headers, payload=b"page", status=200, fields=()
):
    header_block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode()
    return _make_warc_record(
        "response", record_id, url, offset_seconds, header_block + payload, fields
    )


def _make_revisit_record(record_id, url, offset_seconds, *headers, fields=()):
    header_block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return _make_warc_record(
        "revisit", record_id, url, offset_seconds, header_block, fields
    )


def _resolve(spark, records):
    captures = parse_records(
        with_conflicting_columns(table(spark, zip(records), "record binary"))
    )
    return resolve_revisits(
        captures.selectExpr("*", "1 AS content", "2 AS canonical_url")
    )


def test_canonical_url_normalizes_variants(spark):
    expected = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "https://example.org:443/A/?b=2&utm_source=x&&a=1#top": "https://example.org/A/?a=1&b=2",
        "https://example.org:80?gclid=1": "https://example.org:80/",
        "http://example.org/#x?y": "http://example.org/",
        "no url": None,
        None: None,
    }
    urls = table(spark, zip(expected), "url string")
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == expected


def test_resolves_latest_prior_response_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "9")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(0)
    captures = [
        (rng.randrange(60), f"r{n:03}", f"http://example.org/{rng.choice('aaaabc')}")
        for n in range(600)
    ]
    responses, revisits = captures[:25], captures[25:]
    records = [
        _make_response_record(record_id, url, ts, payload=record_id.encode())
        for ts, record_id, url in responses
    ] * 2
    records += [
        _make_revisit_record(record_id, f"{url}#part", ts)
        for ts, record_id, url in revisits
    ]
    expected = []
    for ts, record_id, url in revisits:
        original = max(
            (row for row in responses if row[2] == url and row[0] < ts), default=None
        )
        expected.append(
            (record_id, original and original[1], original and original[1].encode())
        )
    actual = _resolve(session, records).select("record_id", "original_id", "payload")
    assert_same_rows(actual, expected)


def test_checks_cache_validators_and_merges_only_allowed_headers(spark):
    url = "http://example.org/é"
    last_modified = "Last-Modified: Mon, 03 Mar 2025 00:00:00 GMT"
    stored_headers = [
        "Content-Type: text/html;\r\n charset=x",
        'ETag: "1"',
        last_modified,
        "Vary: a",
        "Vary: b",
    ]
    profile = "WARC-Profile: http://example.org/revisit/server-not-modified"
    records = [
        _make_response_record("old", url, 1, 'ETag: "0"'),
        _make_response_record(
            "full",
            url,
            2,
            *stored_headers,
            payload=BINARY_PAYLOAD,
            fields=["WARC-Payload-Digest: sha1:A"],
        ),
        _make_response_record("error page", url, 3, status=500),
        _make_response_record("truncated", url, 3, fields=["WARC-Truncated: length"]),
        _make_response_record("cut off", url, 3)[:-1],
        _make_revisit_record(
            "merged", url, 5, 'etag: "1"', "vary: c", "Content-Type: x", "Set-Cookie: y"
        ),
        _make_revisit_record("weak", url, 5, 'ETag: W/"1"'),
        _make_revisit_record("dated", url, 5, last_modified),
        _make_warc_record("revisit", "bare", url, 5, b"", [profile]),
        _make_revisit_record("stale tag", url, 5, 'ETag: "0"', last_modified),
        _make_revisit_record("stale date", url, 5, "Last-Modified: never"),
        _make_revisit_record("digest", url, 5, fields=["WARC-Payload-Digest: sha1:B"]),
        _make_revisit_record("named", url, 5, fields=["WARC-Refers-To: old"]),
        _make_revisit_record("first", url, 1),
        _make_revisit_record("first", url, 1),
        _make_revisit_record("no time", url, None),
        _make_revisit_record("no url", "", 5),
        b"",
        None,
    ]
    actual = _resolve(spark, records).collect()
    assert sorted((row.record_id, row.outcome) for row in actual) == [
        ("bare", "resolved"),
        ("dated", "resolved"),
        ("digest", "digest_mismatch"),
        ("first", "no_earlier_response"),
        ("first", "no_earlier_response"),
        ("merged", "resolved"),
        ("named", "other_record"),
        ("no time", "unreadable"),
        ("no url", "unreadable"),
        ("stale date", "last_modified_mismatch"),
        ("stale tag", "etag_mismatch"),
        ("weak", "resolved"),
    ]
    assert all(
        row.payload == (BINARY_PAYLOAD if row.outcome == "resolved" else None)
        for row in actual
    )
    (merged_headers,) = (row.headers for row in actual if row.record_id == "merged")
    assert merged_headers == [
        "Content-Type: text/html; charset=x",
        last_modified,
        'etag: "1"',
        "vary: c",
    ]


def test_read_warc_splits_by_content_length_and_reports_corruption(spark, tmp_path):
    records = [
        _make_response_record(
            n, "http://example.org", n, payload=BINARY_PAYLOAD * 90**n
        )
        for n in range(3)
    ]
    terminated = [record + b"\r\n\r\n" for record in records]
    files = {
        "plain.warc": (b"".join(terminated), records),
        "members.warc.gz": (b"".join(map(gzip.compress, terminated)), records),
        "cut.warc.gz": (
            b"".join(map(gzip.compress, terminated))[:-60],
            [*records[:2], None],
        ),
        "other.txt": (b"not an archive", [None]),
        "name with é, %20 and #.warc": (terminated[0], records[:1]),
        "wrong length.warc": (
            b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort",
            [None],
        ),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    actual = read_warc(spark, str(tmp_path)).selectExpr(
        "substring_index(path, '/', -1)", "record"
    )
    expected = [
        (name, record)
        for name, (_, file_records) in files.items()
        for record in file_records
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(expected)


def test_read_warc_streams_files_over_binary_file_max_length(spark, tmp_path):
    record = _make_response_record(
        "large", "http://example.org", 0, payload=bytes(3 << 20)
    )
    (tmp_path / "large.warc").write_bytes((record + b"\r\n\r\n") * 7)
    with overriding(spark, "spark.sql.sources.binaryFile.maxLength", 1 << 20):
        sizes = (
            read_warc(spark, str(tmp_path)).select(F.octet_length("record")).collect()
        )
    assert sizes == [(len(record),)] * 7


def test_empty_input_returns_no_rows(spark):
    assert _resolve(spark, []).collect() == []


def test_canonical_url_normalizes_percent_encoding_and_dot_segments(spark):
    paths = {
        "%7euser/%41%2d?q=%5f": "~user/A-?q=_",
        "a%2fb/%c3%a9?x=%26&w=%3d": "a%2Fb/%C3%A9?w=%3D&x=%26",
        "%2541/100%/%zz/%4": "%2541/100%/%zz/%4",
        "a/./b/../c": "a/c",
        "a/%2E%2e/c": "c",
        "../../a/b/..": "a/",
        "a//b/.": "a//b/",
        ".hidden/a../...?up=../x": ".hidden/a../...?up=../x",
    }
    rows = [(path, f"http://a.example/{path}") for path in paths]
    urls = table(spark, rows, "path string, url string")
    actual = dict(urls.select("path", canonical_url(urls["url"])).collect())
    assert actual == {
        path: f"http://a.example/{normalized}" for path, normalized in paths.items()
    }
