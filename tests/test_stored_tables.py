"""Test overwrites and write atomicity for stored tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from blockweir.errors import ConfigurationError, SchemaDriftError
from blockweir.operators.combine import upsert
from blockweir.sources.blocks import ALL_BLOCKS, BlockRange
from blockweir.sources.inputs import literal_table
from blockweir.sources.schemas import LONG, TEXT, struct
from blockweir.sources.stored import BlockTable, SnapshotTable, open_table
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import physical_plan

SCHEMA = struct(block_number=LONG, note=TEXT)


@pytest.fixture
def rows(spark):
    return lambda blocks, note: literal_table(
        spark, [(block, note) for block in blocks], SCHEMA
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return BlockTable(spark, str(tmp_path / "table"), SCHEMA, bucket_blocks=10)


def notes_by_block(table, *ranges) -> str:
    return "".join(note for _, note in collect_sorted_rows(table.read(*ranges)))


def test_range_replace_preserves_other_blocks_and_existing_files(table, rows, tmp_path):
    table.replace(rows(range(20), "a"), ALL_BLOCKS)
    files_before = set(tmp_path.rglob("*.parquet"))
    snapshot_df = table.read()
    table.replace(rows(range(5, 13), "b"), BlockRange(5, 12))
    table.replace(rows([11], "c"), BlockRange(10, 15))
    table.replace(rows([], ""), BlockRange(0, 1))
    assert notes_by_block(table) == "aaabbbbbcaaaa"
    assert notes_by_block(table, BlockRange(4, 5), BlockRange(11, 16)) == "abca"
    assert files_before <= set(tmp_path.rglob("*.parquet"))
    assert snapshot_df.count() == 20


def test_range_read_prunes_partitions(table, rows):
    table.append(rows(range(50), "a"), ALL_BLOCKS)
    plan = physical_plan(table.read(BlockRange(12, 25)))
    assert "block_bucket" in plan.split("PartitionFilters")[1].split("]")[0]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows([1], "a"), BlockRange(1, 1), {"step": 1})
    failing_df = table.spark.range(2).selectExpr(
        "id AS block_number", "string(raise_error('stop')) AS note"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, ALL_BLOCKS, {"step": 2})
    assert (notes_by_block(table), table.notes(), table.version()) == (
        "a",
        {"step": 1},
        1,
    )


def test_compaction_preserves_rows_and_leaves_old_parts_unreferenced(
    spark, table, rows
):
    for block in range(3):
        table.append(rows([block], "a"), BlockRange(block, block))
    reopened = open_table(spark, table.path)
    reopened.replace(reopened.clustered(reopened.read()), ALL_BLOCKS)
    assert notes_by_block(table) == "aaa"
    assert len(table.read().inputFiles()) == 1
    assert len(table.unused_folders()) == 3


def test_finds_latest_version_after_many_commits(table, rows):
    table.append(rows(range(40), "a"), ALL_BLOCKS)
    for block in range(35):
        table.replace(rows([], ""), BlockRange(block, block))
        assert table.version() == block + 2
    assert notes_by_block(table) == "aaaaa"


def test_rejects_schema_or_layout_mismatch(spark, table, rows):
    table.create()
    with pytest.raises(SchemaDriftError):
        table.append(rows([1], "a").drop("note"), ALL_BLOCKS)
    with pytest.raises(SchemaDriftError):
        BlockTable(
            spark, table.path, struct(block_number=LONG), bucket_blocks=10
        ).read()
    with pytest.raises(ConfigurationError):
        BlockTable(spark, table.path, SCHEMA, bucket_blocks=11).read()
    with pytest.raises(ConfigurationError):
        open_table(spark, f"{table.path}-elsewhere")


def test_snapshot_is_single_parquet_directory_and_supports_self_overwrite(
    spark, rows, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.replace(rows([1, 2, 3], "a"))
    previous_df = table.read()
    table.replace(upsert(table.read(), rows([3, 4], "b"), "block_number"))
    old_dir, new_dir = sorted(map(str, tmp_path.glob("part=*")))
    assert (
        notes_by_block(open_table(spark, str(tmp_path))) == "aabb"
        and previous_df.count() == 3
    )
    assert collect_sorted_rows(spark.read.parquet(new_dir)) == collect_sorted_rows(
        table.read()
    ) and table.unused_folders() == [old_dir]


def test_append_to_partitioned_table_merges_schemas(spark, rows, tmp_path):
    for note, column in (("a", "first"), ("b", "second")):
        df = rows([1], note).withColumn(column, lit("x"))
        BlockTable(spark, str(tmp_path), df.schema, split_by=["note"]).append(
            df, ALL_BLOCKS
        )
    assert collect_sorted_rows(
        open_table(spark, str(tmp_path)).read(), "note", "first", "second"
    ) == [
        ("a", "x", None),
        ("b", None, "x"),
    ]
