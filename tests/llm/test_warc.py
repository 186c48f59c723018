"""Tests for writing WARC archives and detecting record boundaries from arbitrary input splits."""

import gzip
import hashlib
from base64 import b32encode
from contextlib import closing
from pathlib import Path
from unittest.mock import Mock

import pytest

from blockweir.errors import ConfigurationError
from blockweir.llm.queries import archive_round_trip
from blockweir.llm.warc import read_records, read_warc, record_index, write_warc
from blockweir.llm.warc.archive import ArchiveReader
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(uri: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {uri}\r\ncontent-length:\r\n {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def stored_member(data: bytes) -> bytes:
    """Wrap ``data`` in an uncompressed gzip member, so its bytes appear verbatim in the file."""
    return gzip.compress(data, compresslevel=0)


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    pages = [
        (row["page_id"], row["url"], row["html"]) for row in load_sample_rows("pages")
    ]
    pages += [
        (100, None, None),
        (101, "a", ""),
        (102, "b\r\nWARC-Type: x", "é"),
        (103, "c", "é"),
        (103, "c", "é"),
    ]
    pages += [
        (None, "d", "é"),
        (104, "e", pages[0][2]),
        (105, "f", generate_text(1, 300_000)),
    ]
    with_extra_columns(
        table(spark, pages, PAGE_SCHEMA), "payload", "original"
    ).write.parquet(f"{tmp_path}/pages.parquet")

    def compute_expected_row(page_id: int | None, _: str, html: str | None) -> tuple:
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        return (
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    result = archive_round_trip(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(
        (compute_expected_row(*page) for page in pages), key=repr
    )


def test_written_records_conform_to_warc_format(spark, tmp_path):
    pages = table(
        spark,
        [(1, "http://a/ b", "<p>é</p>"), (2, "http://c/", "<p>é</p>")],
        PAGE_SCHEMA,
    ).coalesce(1)
    ((path, count),) = collect_sorted_rows(write_warc(pages, f"{tmp_path}/a b"))
    revisit, response = gzip.decompress(
        Path(path.removeprefix("file:")).read_bytes()
    ).split(b"WARC/1.1\r\n")[1:]
    assert count == 2
    assert (
        revisit.startswith(b"WARC-Type: revisit\r\n")
        and b"WARC-Target-URI: http://a/%20b\r\n" in revisit
    )
    assert response.startswith(b"WARC-Type: response\r\n") and response.endswith(
        "\r\n\r\n<p>é</p>\r\n\r\n".encode()
    )
    assert collect_sorted_rows(read_warc(spark, f"{tmp_path}/a b"), "payload") == [
        (b"",),
        ("<p>é</p>".encode(),),
    ]
    with pytest.raises(ConfigurationError):
        write_warc(pages, f"{tmp_path}/a b")


@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    for suffix, encode in ((".warc", bytes), (".warc.gz", stored_member)):
        # Synthetic adversarial payloads: chains of embedded records, and one that ends exactly where its container does.
        embedded = b"".join(
            encode(make_warc_record("quoted", b"x" * size))
            for size in range(0, 400, 40)
        )
        blocks = [
            b"",
            embedded,
            b"WARC/1.1\r\n",
            make_warc_record("quoted", b"y" * 900)[:-4],
            b"z" * 2500,
            embedded,
        ]
        blocks += [b"field: WARC/1.0\r\n" * 600, b"end"]
        records = [(f"{suffix}/{i}", block) for i, block in enumerate(blocks)]
        (tmp_path / f"crawl{suffix}").write_bytes(
            b"".join(encode(make_warc_record(*record)) for record in records)
        )
        expected += records
    (tmp_path / "empty.warc").write_bytes(b"")
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), split_bytes), "url", "payload"
    ) == sorted(expected)


@pytest.mark.parametrize("split_bytes", [9000, 1 << 20])
def test_reads_headers_with_any_number_of_lines(spark, tmp_path, split_bytes):
    # Synthetic headers: one with many fields before Content-Length, one with a long folded field after it.
    fields = b"".join(b"Field-%d: WARC/1.0\r\n" % i for i in range(1500))
    many_fields = make_warc_record("many", b"one").replace(
        b"content-length", fields + b"content-length"
    )
    folded = make_warc_record("folded", b"two").replace(
        b"\r\n\r\n", b"\r\nNote:" + b"\r\n more" * 1500 + b"\r\n\r\n", 1
    )
    for suffix, encode in ((".warc", bytes), (".warc.gz", stored_member)):
        (tmp_path / f"long{suffix}").write_bytes(
            b"".join(
                map(encode, [many_fields, folded, make_warc_record("last", b"three")])
            )
        )
    result = read_warc(spark, str(tmp_path), split_bytes).selectExpr(
        "url", "payload", "size(headers)"
    )
    assert collect_sorted_rows(result) == sorted(
        [("many", b"one", 1503), ("folded", b"two", 4), ("last", b"three", 3)] * 2
    )


def test_candidate_scan_avoids_quadratic_header_reads(tmp_path, monkeypatch):
    # Synthetic adversarial payload: every line looks like the start of a record.
    data = make_warc_record("trap", b"field: WARC/1.0\r\n" * 5000)
    (tmp_path / "trap.warc").write_bytes(data)
    with closing(ArchiveReader(f"{tmp_path}/trap.warc")) as archive:
        monkeypatch.setattr(archive, "_read", read_spy := Mock(wraps=archive._read))
        assert list(archive.candidates(0, len(data))) == [(0, len(data))]
    assert sum(call.args[1] for call in read_spy.call_args_list) < 4 * len(data)


def test_detects_truncated_file(spark, tmp_path):
    intact = make_warc_record("a" * 20_000, b"whole")
    # Deliberately truncate the second record.
    (tmp_path / "cut.warc").write_bytes(
        intact + make_warc_record("b", b"not whole")[:-7]
    )
    with pytest.raises(Exception, match=f"cut.warc is damaged at offset {len(intact)}"):
        read_warc(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"whole",)]
    index = record_index(spark, str(tmp_path))
    assert collect_sorted_rows(index, "offset", "length") == [
        (0, len(intact)),
        (len(intact), None),
    ]
    assert collect_sorted_rows(read_records(index.filter("offset = 0")), "payload") == [
        (b"whole",)
    ]


def test_empty_table(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, str(tmp_path)).collect() == []
