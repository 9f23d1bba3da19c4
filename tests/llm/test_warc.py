"""Test lossless WARC round trips and the handling of deliberately corrupted archives."""

import gzip
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm import warc
from rostrum.llm.warc_format import (
    BLANK_LINE,
    decode_chunks,
    encode_chunks,
    format_record,
    parse_records,
)
from tests.comparing import rows
from tests.llm.corpora import documents, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_BYTES = st.lists(
    st.sampled_from([b"\r", b"\n", b"\r\n", b"0", b"WARC/1.1", b"\xff"]), max_size=12
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(EDGE_CASE_BYTES, max_size=4), st.integers(1, 9))
def test_blocks_and_chunks_round_trip_with_any_content(blocks, chunk_bytes):
    archive = b"".join(
        format_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert [
        record[1:] for record in parse_records(iter(archive.split(BLANK_LINE)))
    ] == [(b, None) for b in blocks]
    assert all(
        decode_chunks(encode_chunks(block, chunk_bytes)) == block for block in blocks
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"A;name=value\r\n0123456789\r\n1 \r\n!\r\n000\r\nTrailer: x\r\n\r\n",
            b"0123456789!",
        ),
        (b"3\r\nabc\r\n", None),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"-1\r\n\r\n", None),
    ],
)
def test_decode_chunks_handles_extensions_trailers_and_invalid_framing(body, payload):
    assert decode_chunks(body) == payload


def test_pages_round_trip_through_archives(spark, tmp_path):
    rng = random.Random(5)
    nested_record = format_record({"WARC-Type": "response"}, b"inner").decode()
    bodies = [
        None,
        "",
        "é漢😀" * 70,
        "\r\n\r\n\r",
        "\0",
        nested_record,
        random_text(rng, 40_000),
        *["<p>hot</p>" * 50] * 200,
    ]
    urls = [
        None,
        "http://example.com/a b\r\nWARC-Type: x",
        *["http://example.com/"] * len(bodies),
    ]
    pages = [
        (page_id, url, html) for page_id, (url, html) in enumerate(zip(urls, bodies))
    ]
    pages += [pages[2], pages[9], (None, "http://example.com/", "no id")]
    warc.write_archives(
        documents(spark, pages, PAGES_SCHEMA),
        f"{tmp_path}/out",
        segment_bytes=300,
        chunk_bytes=64,
    )

    captures_df = warc.resolve_revisits(
        warc.read_captures(spark, f"{tmp_path}/out"), ["page_id", "payload"]
    )
    actual_df = captures_df.selectExpr(
        "page_id",
        "record_type",
        "original.page_id",
        "coalesce(payload, original.payload)",
    )
    original_ids = {1: "0"} | dict.fromkeys(range(8, 207), "7")
    assert Counter(rows(actual_df)) == Counter(
        (
            str(n),
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
            (html or "").encode(),
        )
        for n, _, html in pages[:-1]
    )
    assert rows(captures_df.filter("fault IS NOT NULL")) == []
    assert rows(captures_df.filter("page_id = '1'").select("url")) == [
        ("http://example.com/a%20b%0D%0AWARC-Type:%20x",)
    ]

    type_counts = Counter()
    for remaining_bytes in map(
        lambda path: path.read_bytes(), tmp_path.glob("out/*.warc.gz")
    ):
        while remaining_bytes:
            decompressor = zlib.decompressobj(31)
            ((fields, block, _),) = parse_records(
                iter(decompressor.decompress(remaining_bytes).split(BLANK_LINE))
            )
            assert decompressor.eof and len(block) <= 300
            type_counts[fields["warc-type"]] += 1
            remaining_bytes = decompressor.unused_data
    assert type_counts["revisit"] == 201 and type_counts["continuation"] > 500


def make_segmented_response(record_id, message, total_length=None):
    """Build a WARC response split into three segment records."""
    response_header = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_header = {
        "WARC-Type": "continuation",
        "warc-segment-origin-id": record_id,
    }
    headers = [
        response_header,
        continuation_header,
        continuation_header
        | {"WARC-Segment-Total-Length": total_length or len(message)},
    ]
    blocks = [message[:20], message[20:50], message[50:]]
    return [
        format_record(headers[n] | {"WARC-Segment-Number": n + 1}, blocks[n])
        for n in range(3)
    ]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    message = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5\r\nhello\r\n6\r\n world\r\n0\r\n\r\n"
    valid_segments = make_segmented_response("whole", message)
    records = [
        *valid_segments,
        valid_segments[1],
        *make_segmented_response("gap", message)[::2],
        *make_segmented_response("unfinished", message)[:2],
    ]
    records += [
        *make_segmented_response("too short", message, 999),
        *make_segmented_response("framing", message.replace(b"5\r", b"4\r")),
    ]
    records += [
        *make_segmented_response("conflict", message),
        make_segmented_response("conflict", message.upper())[1],
    ]
    records += [
        format_record({"WARC-Record-ID": "altered"}, b"text").replace(b"text", b"test"),
        b"junk" + BLANK_LINE,
    ]
    random.Random(6).shuffle(records)
    truncated_record = format_record({"WARC-Record-ID": "cut off"}, b"x" * 99)[:-50]
    (tmp_path / "a.warc").write_bytes(b"".join([*records[::2], truncated_record]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))

    assert Counter(
        rows(
            warc.read_captures(spark, str(tmp_path)).select(
                "record_id", "payload", "fault"
            )
        )
    ) == Counter(
        [
            ("whole", b"hello world", None),
            ("gap", None, "missing segment"),
            ("unfinished", None, "missing segment"),
            ("too short", None, "wrong total length"),
            ("framing", None, "broken chunks"),
            ("conflict", None, "conflicting segments"),
            ("altered", None, "wrong block digest"),
            ("cut off", None, "wrong record length"),
            (None, None, "not a record"),
        ]
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    warc.write_archives(documents(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert (
        rows(
            warc.resolve_revisits(warc.read_captures(spark, f"{tmp_path}/out"), ["url"])
        )
        == []
    )
