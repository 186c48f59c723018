"""Write pages to WARC archives, deduplicating identical payloads."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from blockweir.errors import ConfigurationError
from blockweir.llm.frames import text_or_empty
from blockweir.llm.warc.archive import END_OF_RECORD, GZIP_FORMAT, resolve_path
from blockweir.llm.workers import map_batches
from blockweir.sources.files import Folder
from blockweir.sources.scratch import materialized, scratch_folder

MANIFEST = "manifest.parquet"

# WARC 1.1 profile for a revisit record whose payload is identical to an archived one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_LEVEL = 3
_BUFFER_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page into a new or empty ``folder``, with one archive per partition.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records that refer to it. The id is stored in the
    ``WARC-Page-ID`` header. Returns the ``path`` and number of ``records`` of each archive. This result is also
    saved as ``MANIFEST``, which marks the folder as complete. Each archive is written atomically, and a retried
    task overwrites its own output.

    Null HTML is written as an empty payload, and payloads are never truncated. A null URL is written as
    ``about:blank``, and spaces and control characters in a URL are percent-encoded. A null id sorts lowest and
    its header is omitted. Ties on id go to the larger URL. Duplicate rows are all written and share a record id.
    An empty input produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.names():
        raise ConfigurationError(f"{folder} is not empty")
    page = struct(col(id_column).alias("id"), make_valid_utf8(url_column).alias("url"))
    captures = pages.select(
        page.alias("page"), text_or_empty(html_column).cast("binary").alias("payload")
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_archive, folder=output_folder.uri, compress=compress, date=date
    )
    with scratch_folder(spark, "warc") as scratch:
        # Materialize the duplicates so Spark knows their size and can broadcast them if small, avoiding a page shuffle.
        records = captures.join(
            materialized(duplicates, f"{scratch}/repeated"), "content", "left"
        )
        archives = map_batches(
            records.select("page", "payload", "original"),
            write,
            "path string, records long",
        )
        return materialized(archives, f"{folder}/{MANIFEST}")


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, compress: bool, date: str
) -> Iterator[pa.RecordBatch]:
    captures = (capture for batch in batches for capture in batch.to_pylist())
    if (first := next(captures, None)) is None:
        return
    file_name = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    file_system, folder_path = resolve_path(folder)
    file_system.create_dir(folder_path)
    temp_path = f"{folder_path}/.{uuid4().hex}.draft"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for capture in chain([first], captures):
            record = _serialize_record(**capture, date=date)
            stream.write(
                zlib.compress(record, _GZIP_LEVEL, GZIP_FORMAT) if compress else record
            )
            record_count += 1
    file_system.move(temp_path, f"{folder_path}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _serialize_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    digest = f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"
    is_revisit = original not in (None, page)
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["id"] is not None:
        fields["WARC-Page-ID"] = _escape_header_value(str(page["id"]))
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + END_OF_RECORD


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return (
        f"<{uuid5(NAMESPACE_URL, repr((page['id'], page['url'], digest, date))).urn}>"
    )


def _target_uri(page: dict) -> str:
    return _escape_header_value(page["url"] or "about:blank")


def _escape_header_value(text: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), text)
