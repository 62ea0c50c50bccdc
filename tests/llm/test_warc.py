"""Tests for WARC reading and writing. The pages and corrupt archives defined here are synthetic."""

import gzip
import io
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daylake.llm import warc
from daylake.llm.queries import warc_round_trip
from daylake.llm.tasks import map_batches
from daylake.llm.warc import ArchiveOptions, read_warc, resolve_revisits, write_warc
from daylake.llm.warc_format import (
    WarcFormatError,
    extract_http_payload,
    build_http_response,
    parse_records,
    record,
)
from daylake.operators.inline import inline_table
from tests.llm.support import collect_by_id, generate_text, sample_rows

CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:  Chunked\r\n\r\n"
FAKE_RECORD_BOUNDARY = "\r\n0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (1, None, None),
    (2, "http://a.example/\r\nWARC-Type: revisit", ""),
    (3, "http://a.example/3", FAKE_RECORD_BOUNDARY),
    *((n, "http://a.example/large", "é" * 500) for n in (4, 9, -5)),
    *((n, "http://a.example/small", "x" * 999) for n in (6, 7, 7)),
    (8, "http://a.example/long", generate_text(8, 20_000)),
    (None, "http://a.example/none", "without an id"),
]


def pages(spark, rows):
    pages_df = inline_table(spark, rows, "page_id long, url string, html string")
    return pages_df.selectExpr("*", "1 AS payload", "1 AS original").repartition(2)


def segment(origin_id, segment_number, block, total_length=None):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "WARC-Segment-Number": segment_number,
    }
    if segment_number > 1:
        headers |= {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id}-{segment_number}",
        }
        headers["WARC-Segment-Origin-ID"] = origin_id
    return record(
        headers | ({"WARC-Segment-Total-Length": total_length} if total_length else {}),
        block,
    )


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert extract_http_payload(build_http_response(payload, chunk_size)) == payload


def test_skips_chunk_extensions_and_trailers():
    assert (
        extract_http_payload(
            CHUNKED_HEADER
            + b"A;n=1\r\n0123456789\r\n2\r\n\r\n\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789\r\n"
    )
    assert extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n2\r\nab") == b"2\r\nab"


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"-1\r\n\r\n", b"f" * 30 + b"\r\n"],
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(WarcFormatError):
        extract_http_payload(CHUNKED_HEADER + body)


def test_sample_round_trips(spark, sample_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in sample_rows(sample_dir, "pages", "page_id", "html")
    }
    expected = {
        n: (len(payload), sha1(payload).hexdigest(), "response", None)
        for n, payload in payloads.items()
    }
    assert collect_by_id(warc_round_trip(spark, sample_dir)) == expected


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    output_dir = tmp_path / "web archive"
    write_warc(
        pages(spark, PAGES),
        str(output_dir),
        ArchiveOptions(file_bytes=5000, segment_bytes=700, chunk_bytes=33),
    )
    captures_df = resolve_revisits(read_warc(spark, str(output_dir)))
    expected = {
        n: ("response", None, (html or "").encode(), None) for n, _, html in PAGES[:-1]
    }
    expected |= dict.fromkeys((4, -5), ("revisit", 9, "é".encode() * 500, None))
    assert (
        collect_by_id(
            captures_df.select(
                "page_id", "record_type", "refers_to", "payload", "problem"
            )
        )
        == expected
    )
    blocks_per_file = [
        [block for _, block in parse_records(gzip.open(path))]
        for path in output_dir.glob("*.warc.gz")
    ]
    assert (
        len(blocks_per_file) > 10
        and max(len(block) for blocks in blocks_per_file for block in blocks) == 700
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    block = CHUNKED_HEADER + b"3\r\nabc\r\n0\r\n\r\n"
    parts = (block[:20], block[20:-9], block[-9:])
    total_length = len(block)
    plain_records = [
        segment(origin_id, 1, parts[0])
        for origin_id in ("whole", "gap", "endless", "length", "conflict")
    ]
    plain_records += [
        segment("whole", 3, parts[2], total_length),
        segment("gap", 3, parts[2], total_length),
        segment("conflict", 2, b"?"),
    ]
    gzip_records = [
        segment(origin_id, 2, parts[1])
        for origin_id in ("whole", "whole", "endless", "length", "conflict", "orphan")
    ]
    gzip_records += [
        segment("length", 3, parts[2], total_length + 1),
        segment("conflict", 3, parts[2], total_length),
    ]
    gzip_records += [
        record(
            {
                "WARC-Type": "response",
                "WARC-Record-ID": "\r\n folded",
                "WARC-Payload-Digest": "sha1:A",
            },
            block,
        )
    ]
    (tmp_path / "b.warc").write_bytes(
        b"".join(
            [
                record({"WARC-Type": "warcinfo"}, b""),
                *plain_records,
                plain_records[0][:-9],
            ]
        )
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*gzip_records, gzip_records[0]]))[:-30]
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    assert {
        row.record_id: row.payload or row.problem for row in rows if row.record_id
    } == {
        "whole": b"abc",
        "length": "the segments don't have their total length",
        "folded": "the payload doesn't have its digest",
    } | dict.fromkeys(
        ["gap", "endless", "conflict", "orphan-2"],
        "segments are missing or in conflict",
    )
    assert [row.problem[:19] for row in rows if not row.record_id] == [
        "the file breaks off"
    ] * 2


def test_skewed_origin_id_does_not_collect_duplicate_or_incomplete_segments(
    spark, tmp_path, monkeypatch
):
    input_dfs = []
    monkeypatch.setattr(
        warc,
        "map_batches",
        lambda df, *args: input_dfs.append(df) or map_batches(df, *args),
    )
    for name in "abc":
        duplicate_segments = [
            segment("copied", 1, b"ab"),
            segment("copied", 2, b"cd", 4),
        ] * 1000
        unterminated_segments = [
            segment("endless", segment_number, b"x")
            for segment_number in range(1, 2000)
        ]
        (tmp_path / f"{name}.warc").write_bytes(
            b"".join(duplicate_segments + unterminated_segments)
        )
    captures = collect_by_id(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem")
    )
    assert captures == {
        "copied": (b"abcd", None),
        "endless": (None, "segments are missing or in conflict"),
    }
    assert [len(row.parts) for row in input_dfs[-1].collect()] == [2]


@pytest.mark.parametrize("length", ["", "-1", "9" * 15, "9" * 25, "9" * 5000], ids=len)
def test_rejects_invalid_content_length(length):
    stream = io.BufferedReader(
        io.BytesIO(f"WARC/1.1\r\nContent-Length: {length}\r\n\r\nabc".encode())
    )
    with pytest.raises(WarcFormatError):
        list(parse_records(stream))
