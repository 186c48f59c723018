"""Versioned output tables with atomic commits.

Each write is a plain Parquet write to a new folder, ``<table>/part=<name>``. It is committed by
publishing a small version record to ``<table>/_versions`` that lists the table's current folders. As a
result, readers never see partial writes, a job can read the table it is rewriting, and files are never
overwritten or deleted. Concurrent writers to the same table are not supported.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from blockweir.errors import ConfigurationError
from blockweir.sources.blocks import (
    ALL_BLOCKS,
    BUCKET_COLUMN,
    BUCKET_BLOCKS,
    BlockRange,
    in_buckets,
    with_bucket,
)
from blockweir.sources.files import Folder
from blockweir.sources.inputs import literal_table, validate_schema
from blockweir.sources.schemas import LONG, TEXT, struct

_PART = "part"

# Most stored data is hex digits, which Zstandard compresses by half and Snappy does not compress.
COMPRESSION = "zstd"

# Each append adds a folder. An appendable table is compacted into one folder when it reaches this limit.
MAX_FOLDERS = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TablePart:
    """A data folder and the block range for which it is valid."""

    name: str
    first: int = ALL_BLOCKS.first
    last: int = ALL_BLOCKS.last
    is_trimmed: bool = (
        False  # whether the folder also contains blocks superseded by a later write
    )

    @property
    def blocks(self) -> BlockRange:
        return BlockRange(self.first, self.last)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    parts: Sequence[_TablePart] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    schema: StructType = field(default_factory=StructType)


class StoredTable:
    """Base class for versioned tables. A table reads as empty until its first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, **layout: Any
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._layout = layout
        self._versions = Folder(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the current version number, which is the number of commits so far."""
        return self._current().number

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata committed with the data, such as the highest sealed block."""
        return self._current().notes

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        base = self._current()
        if base.number == 0:
            self._publish(base, [])

    def unused_folders(self) -> list[str]:
        """List superseded and partially written folders, which a retention job can delete while no job is running."""
        referenced = {f"{_PART}={part.name}" for part in self._current().parts}
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(_PART) and name not in referenced
        ]

    def _current(self) -> _TableVersion:
        record = _read_latest_version_record(self._versions)
        if record is None:
            return _TableVersion()
        if record["layout"] != self._layout:
            raise ConfigurationError(
                f"{self.path} was written with {record['layout']}, not {self._layout}"
            )
        schema = StructType.fromJson(record["schema"])
        if not self._layout.get("split_by"):
            validate_schema(self.path, schema, self.schema)
        return _TableVersion(
            record["number"],
            [_TablePart(**part) for part in record["parts"]],
            record["notes"],
            schema,
        )

    def _new_part(
        self, rows: DataFrame, base: _TableVersion, blocks: BlockRange = ALL_BLOCKS
    ) -> _TablePart:
        validate_schema(f"the input for {self.path}", rows.schema, self.schema)
        return _TablePart(
            f"{base.number + 1:010d}-{uuid4().hex[:12]}", blocks.first, blocks.last
        )

    def _folder(self, part: _TablePart) -> str:
        return f"{self.path}/{_PART}={part.name}"

    def _publish(
        self,
        base: _TableVersion,
        parts: Sequence[_TablePart],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        columns = {column.name: column for column in [*base.schema, *self.schema]}
        record = {
            "number": base.number + 1,
            "parts": [asdict(part) for part in parts],
            "notes": {**base.notes, **(notes or {})},
            "layout": self._layout,
            "schema": StructType(list(columns.values())).jsonValue(),
        }
        self._versions.publish_text(
            _version_file_name(record["number"]), json.dumps(record)
        )
        _log.info("%s is at version %d %s", self.path, record["number"], notes or "")

    def _scan(
        self, parts: Sequence[_TablePart], **extra_columns: DataType
    ) -> DataFrame:
        schema = StructType([*self.schema, *struct(**extra_columns, **{_PART: TEXT})])
        if not parts:
            return literal_table(self.spark, [], schema)
        folders = sorted({self._folder(part) for part in parts})
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class SnapshotTable(StoredTable):
    """A table that is fully replaced on each write, so readers only need its latest folder."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._current().parts).drop(_PART)

    def replace(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        base = self._current()
        self._publish(base, [self._write(rows, base)], notes)

    def _write(self, rows: DataFrame, base: _TableVersion) -> _TablePart:
        part = self._new_part(rows, base)
        rows.select(self.schema.names).write.parquet(
            self._folder(part), compression=COMPRESSION
        )
        return part


class AppendableTable(SnapshotTable):
    """A snapshot table that also supports appends without a full rewrite."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        if len(self._current().parts) >= MAX_FOLDERS:
            self.replace(self.read())
        base = self._current()
        part = self._write(rows, base)
        self._publish(base, [*base.parts, part])
        return self._scan([part]).drop(_PART)


class BlockTable(StoredTable):
    """A table partitioned by ``block_number`` bucket, so range reads can prune partitions.

    ``split_by`` adds partition columns, which lets one write store several record types in separate partitions
    and lets later writes add columns. Columns in ``searched_by`` get Parquet Bloom filters, so point lookups
    skip row groups that do not contain the value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_blocks: int = BUCKET_BLOCKS,
        split_by: Sequence[str] = (),
        searched_by: Sequence[str] = (),
    ):
        layout = {
            "bucket_blocks": bucket_blocks,
            "split_by": list(split_by),
            "searched_by": list(searched_by),
        }
        super().__init__(spark, path, schema, **layout)
        self.bucket_blocks = bucket_blocks
        self._partitions = [*split_by, BUCKET_COLUMN]
        self._options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in searched_by
        }
        self._options["parquet.bloom.filter.adaptive.enabled"] = "true"

    def read(self, *ranges: BlockRange) -> DataFrame:
        """Read the rows in any of ``ranges`` (default: all). Later writes do not affect the returned DataFrame."""
        ranges = ranges or (ALL_BLOCKS,)
        parts = [
            part
            for part in self._current().parts
            if any(map(part.blocks.overlaps, ranges))
        ]
        rows = self._scan(parts, **{BUCKET_COLUMN: LONG}).filter(
            in_buckets(self.bucket_blocks, *ranges)
        )
        if trimmed_parts := [part for part in parts if part.is_trimmed]:
            is_untrimmed = f"{_PART} NOT IN ({', '.join(repr(part.name) for part in trimmed_parts)})"
            # The bucket-only predicate prunes superseded files; the block predicate filters out superseded rows.
            for sql_args in ((BUCKET_COLUMN, self.bucket_blocks), ()):
                predicates = (
                    f"{_PART} = '{part.name}' AND {part.blocks.as_sql(*sql_args)}"
                    for part in trimmed_parts
                )
                rows = rows.filter(" OR ".join([is_untrimmed, *predicates]))
        return rows.drop(_PART, BUCKET_COLUMN)

    def append(
        self,
        rows: DataFrame,
        blocks: BlockRange,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``rows``, which must all fall within ``blocks``."""
        base = self._current()
        self._publish(base, [*base.parts, self._write(rows, base, blocks)], notes)

    def replace(
        self,
        rows: DataFrame,
        blocks: BlockRange,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the range ``blocks`` with ``rows``, which must all fall within it. No other block is rewritten."""
        base = self._current()
        self._publish(
            base,
            [*_exclude_blocks(base.parts, blocks), self._write(rows, base, blocks)],
            notes,
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by the table's partition columns to produce well-sized output files."""
        return clustered(rows, self.bucket_blocks, *self._partitions[:-1])

    def _write(
        self, rows: DataFrame, base: _TableVersion, blocks: BlockRange
    ) -> _TablePart:
        part = self._new_part(rows, base, blocks)
        sorted_rows = with_bucket(rows, self.bucket_blocks).sortWithinPartitions(
            *self._partitions, "block_number"
        )
        sorted_rows.write.options(**self._options).parquet(
            self._folder(part), partitionBy=self._partitions
        )
        return part


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table has been committed at ``path``."""
    return _read_latest_version_record(Folder(spark, f"{path}/_versions")) is not None


def open_table(spark: SparkSession, path: str) -> BlockTable | SnapshotTable:
    """Open an existing table using its stored schema."""
    record = _read_latest_version_record(Folder(spark, f"{path}/_versions"))
    if record is None:
        raise ConfigurationError(f"there is no table at {path}")
    table_cls = BlockTable if record["layout"] else SnapshotTable
    return table_cls(
        spark, path, StructType.fromJson(record["schema"]), **record["layout"]
    )


def is_file_sink(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a streaming file sink, where Spark commits the files itself."""
    return Folder(spark, path).has("_spark_metadata")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the file sink or versioned table at ``path``."""
    return (
        spark.read.parquet(path)
        if is_file_sink(spark, path)
        else open_table(spark, path).read()
    )


def clustered(rows: DataFrame, bucket_blocks: int, *columns: str) -> DataFrame:
    """Rebalance ``rows`` by ``columns`` and block bucket. Spark splits buckets that are too large for one task."""
    return (
        with_bucket(rows, bucket_blocks)
        .hint("rebalance", *columns, BUCKET_COLUMN)
        .drop(BUCKET_COLUMN)
    )


def _exclude_blocks(
    parts: Sequence[_TablePart], blocks: BlockRange
) -> list[_TablePart]:
    return [
        replace(
            part,
            first=subrange.first,
            last=subrange.last,
            is_trimmed=part.is_trimmed or subrange != part.blocks,
        )
        for part in parts
        for subrange in part.blocks.without(blocks)
    ]


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _read_latest_version_record(versions: Folder) -> dict[str, Any] | None:
    """Return the latest version record, or ``None`` if there is none.

    Version numbers are contiguous, so an exponential search finds the latest without listing the thousands of
    records that a streaming job can produce.
    """
    upper_bound = 1
    while versions.has(_version_file_name(upper_bound)):
        upper_bound *= 2
    if upper_bound == 1:
        return None
    next_version = bisect_left(
        range(upper_bound),
        True,
        upper_bound // 2 + 1,
        key=lambda n: not versions.has(_version_file_name(n)),
    )
    return json.loads(versions.read_text(_version_file_name(next_version - 1)))
