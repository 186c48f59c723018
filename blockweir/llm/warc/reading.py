"""Read verified WARC records and resolve revisit records to their original responses."""

from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, struct, when

from blockweir.functions.basics import unique_column_name
from blockweir.llm.warc.archive import ArchiveReader
from blockweir.llm.warc.boundaries import SPLIT_BYTES, resolve_splits, verified_records
from blockweir.llm.workers import map_batches
from blockweir.operators.joins import lookup_join
from blockweir.session import ARROW_BATCH_BYTES

# Header fields that are also exposed as top-level columns.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.struct(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all WARC records under ``folder``, with the same schema as :func:`read_records`.

    Records embedded in a payload are not parsed as records, and a record may span multiple splits. A truncated
    or corrupt file fails the job with its path and offset. With ``strict=False``, the records before that
    offset are returned instead. Empty files and folders produce no rows.
    """
    splits = resolve_splits(spark, folder, split_bytes)
    return _with_field_columns(
        map_batches(
            splits,
            lambda batches: _fetch_records(verified_records(batches), strict),
            _RECORD_SCHEMA,
        )
    )


def read_records(index: DataFrame, strict: bool = True) -> DataFrame:
    """Read the records at each ``path``, ``offset`` and ``length`` in a ``record_index`` result.

    Returns ``path``, ``offset``, ``headers`` (keyed by lowercase name), ``http_head`` and ``payload``, plus
    ``record_type``, ``record_id``, ``url`` and ``refers_to`` from the headers. For HTTP messages, the payload is
    the body as archived. For other records, it is the entire content block and ``http_head`` is null.
    """
    locations = index.select("path", "offset", "length")
    return _with_field_columns(
        map_batches(
            locations, lambda batches: _fetch_records(batches, strict), _RECORD_SCHEMA
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the referenced record for revisits, or else from the row itself.

    The struct is null if the referenced record is not in ``records``. The input is scanned twice.
    """
    join_key = unique_column_name("_original_id", records)
    is_revisit = col("record_type") == "revisit"
    originals = records.filter(~is_revisit).groupBy(col("record_id").alias(join_key))
    originals = originals.agg(first(struct(*columns)).alias("original"))
    original_id = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    return lookup_join(
        records.drop("original").withColumn(join_key, original_id), originals, join_key
    ).drop(join_key)


def _with_field_columns(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: col("headers")[field] for name, field in _FIELD_COLUMNS.items()}
    )


def _iter_valid_locations(
    batches: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[dict]:
    for location in (location for batch in batches for location in batch.to_pylist()):
        if location["length"] is not None:
            yield location
        elif strict:
            raise ValueError(
                f"{location['path']} is damaged at offset {location['offset']}"
            )


def _fetch_records(
    batches: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path, file_locations in groupby(
        _iter_valid_locations(batches, strict), itemgetter("path")
    ):
        with closing(ArchiveReader(path)) as archive:
            for location in file_locations:
                for fields, block in archive.records(
                    location["offset"], location["length"]
                ):
                    rows.append(
                        (
                            path,
                            location["offset"],
                            fields,
                            *_split_http_message(fields, block),
                        )
                    )
                    batch_bytes += location["length"] + len(block)
                    if batch_bytes >= ARROW_BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, _RECORD_SCHEMA)
                        )
                        rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_SCHEMA))


def _split_http_message(
    fields: dict[str, str], block: bytes
) -> tuple[str | None, bytes]:
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    header, _, payload = block.partition(b"\r\n\r\n")
    return header.decode("latin-1"), payload
