"""Test WARC reading and writing. The hand-written archives are synthetic, and some are deliberately corrupt."""

import gzip
import hashlib
from pathlib import Path
from random import Random

import pytest

from gatehouse.llm.warc import build_page_index, read_warc, write_warc
from gatehouse.llm.warc_format import records, decode_chunked
from tests.llm.support import collect_by_id, random_prose, with_clashing_columns
from tests.support import make_dataframe, get_query_plan, rows_of

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}

CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;x=1\r\nhello\r\nA\r\n, my world\r\n0\r\nT: 1\r\n\r\n"


def record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_segments(
    record_id: str, declared_length: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    """Split CHUNKED_RESPONSE into more than ten WARC segments, with boundaries inside the chunk framing."""
    first, *rest = (
        CHUNKED_RESPONSE[start : start + 7]
        for start in range(0, len(CHUNKED_RESPONSE), 7)
    )
    first_headers = [
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type: application/http",
    ]
    segments = [record(first, *first_headers, "WARC-Segment-Number: 1")]
    for number, block in enumerate(rest, start=2):
        headers = [
            "WARC-Type: continuation",
            f"warc-segment-origin-id: {record_id}",
            f"WARC-Segment-Number: {number}",
        ]
        segments.append(
            record(
                block,
                *headers,
                *[f"WARC-Segment-Total-Length: {declared_length}"]
                * (number > len(rest)),
            )
        )
    return segments


@pytest.mark.parametrize("segment_bytes", [997, 1 << 20])
def test_round_trip_preserves_payload_bytes(spark, tmp_path, segment_bytes):
    rng = Random(1)
    nested = record(b"inner", "WARC-Type: response").decode()
    htmls = [
        None,
        "",
        "\r\n",
        "\r\n\r\n\r",
        "\x00﻿😀",
        nested * 2,
        "0\r\n\r\n",
        random_prose(rng, 30_000),
    ]
    htmls += ["x" * length for length in range(880, 910)]
    pages_df = make_dataframe(
        spark,
        [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)],
        **PAGE_COLUMNS,
    )
    write_warc(pages_df, str(tmp_path / "the archive"), segment_bytes=segment_bytes)
    rows_by_url = collect_by_id(read_warc(spark, str(tmp_path)), "url")
    assert {url: row["payload"] for url, row in rows_by_url.items()} == {
        f"http://example.org/{n}": (html or "").encode() for n, html in enumerate(htmls)
    }
    raw_records = [
        item
        for file in tmp_path.rglob("*.warc.gz")
        for item in records([gzip.decompress(file.read_bytes())])
    ]
    assert max(len(block) for _, block, _ in raw_records) == segment_bytes
    assert (
        len({fields["warc-record-id"] for fields, _, _ in raw_records})
        == len(raw_records)
        > len(htmls)
    )


def test_large_duplicates_revisit_highest_page_id_and_edge_case_rows_are_kept(
    spark, tmp_path
):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, None, large),
        (3, "a\r\nb: c", large),
        (None, "", large),
        (4, "", small),
        (5, "", small),
    ] * 2
    write_warc(
        with_clashing_columns(make_dataframe(spark, rows, **PAGE_COLUMNS)),
        str(tmp_path / "out"),
        segment_bytes=300,
    )
    index = build_page_index(read_warc(spark, str(tmp_path / "out"))).toArrow()
    assert rows_of(index, "page_id", "payload_bytes", "record_type", "refers_to") == [
        (None, 1000, "response", None),
        (1, 1000, "revisit", 3),
        (3, 1000, "response", None),
        (4, 999, "response", None),
        (5, 999, "response", None),
    ]
    assert set(index["payload_digest"].to_pylist()) == {
        hashlib.sha1(t.encode()).hexdigest() for t in (large, small)
    }


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_dataframe(spark, [], **PAGE_COLUMNS), str(tmp_path / "out"))
    assert build_page_index(read_warc(spark, str(tmp_path / "out"))).count() == 0


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    raw_records = (
        make_segments("whole")
        + make_segments("twice") * 2
        + make_segments("misstated", len(CHUNKED_RESPONSE) + 1)
    )
    raw_records += (
        make_segments("headless")[1:]
        + make_segments("tailless")[:-1]
        + make_segments("holed")[:3]
        + make_segments("holed")[4:]
    )
    raw_records += [
        record(
            CHUNKED_RESPONSE[:-20],
            "WARC-Record-ID: cut",
            "Content-Type: application/http; msgtype=response",
        )
    ]
    raw_records += [
        record(b"as it is", "WARC-Type: resource", "WARC-Record-ID:", "\tfolded")
    ]
    Random(2).shuffle(raw_records)
    Path(tmp_path, "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records[0::3]))
    )
    Path(tmp_path, "b.warc.gz").write_bytes(gzip.compress(b"".join(raw_records[1::3])))
    truncated = record(b"x" * 50, "WARC-Record-ID: end")[:-20]
    Path(tmp_path, "c.warc").write_bytes(
        b"".join([b"noise", *raw_records[2::3], truncated])
    )
    assert rows_of(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "fault"
    ) == [
        (None, None, "not a record"),
        ("cut", None, "broken HTTP framing"),
        ("end", None, "truncated record"),
        ("folded", b"as it is", None),
        ("headless", None, "missing segment"),
        ("holed", None, "missing segment"),
        ("misstated", None, "wrong total length"),
        ("tailless", None, "missing segment"),
        ("twice", b"hello, my world", None),
        ("whole", b"hello, my world", None),
    ]


def test_intact_duplicate_replaces_truncated_segment_and_segments_without_id_are_not_merged(
    spark, tmp_path
):
    segments_without_id = [
        record(block, "WARC-Segment-Number: 1", "WARC-Segment-Total-Length: 1")
        for block in (b"a", b"b")
    ]
    Path(tmp_path, "a.warc").write_bytes(
        b"".join([*segments_without_id, make_segments("mended")[1][:-6]])
    )
    Path(tmp_path, "b.warc").write_bytes(b"".join(make_segments("mended")))
    assert rows_of(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "fault"
    ) == [
        *[(None, None, "segment without origin")] * 2,
        ("mended", b"hello, my world", None),
    ]


def test_segments_are_deduplicated_before_shuffle(spark, tmp_path):
    Path(tmp_path, "flood.warc").write_bytes(b"".join(make_segments("popular")) * 2000)
    records_df = read_warc(spark, str(tmp_path))
    assert rows_of(records_df, "payload") == [(b"hello, my world",)]
    assert (
        "partial_collect_set"
        in get_query_plan(records_df).partition("hashpartitioning")[0]
    )


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"2\r\nab\r\n",
        b"3\r\nab\r\n0\r\n\r\n",
        b"-1\r\n\r\n0\r\n\r\n",
        b"0x1\r\na\r\n0\r\n",
    ],
)
def test_decode_chunked_returns_none_for_invalid_framing(body):
    assert decode_chunked(body) is None


def test_record_parsing_is_independent_of_buffer_boundaries():
    data = b"".join(make_segments("a")) + b"junk" + record(b"", "WARC-Type: metadata")
    assert list(
        records(data[offset : offset + 1] for offset in range(len(data)))
    ) == list(records([data]))
