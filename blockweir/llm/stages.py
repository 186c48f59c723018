"""Run pipeline stages with checkpointing so that an interrupted run can resume."""

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from blockweir.errors import ConfigurationError
from blockweir.llm.queries import read_table
from blockweir.sources.files import Folder
from blockweir.sources.scratch import materialized, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels")
_LINEAGE_FILE = "_origin.json"


class StageResult(NamedTuple):
    """The Parquet output path and row count of a completed stage."""

    name: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    work_dir: str,
) -> Iterator[StageResult]:
    """Run ``stages`` in order on the documents in ``corpus_dir``, yielding each result once saved to ``work_dir``.

    Each stage writes to a new folder and commits it by publishing a ``<stage>.json`` marker. Committed stages are
    skipped, and uncommitted folders are ignored. Nothing in ``work_dir`` is overwritten or deleted, so it is
    rejected if it was initialised with different input files or stage names. Changes to stage code are not detected.
    """
    stage_names = [name for name, _ in stages]
    if len(set(stage_names)) < len(stage_names):
        raise ConfigurationError("every stage needs a name of its own")
    checkpoints = Folder(spark, work_dir)
    lineage = {
        "stages": stage_names,
        **{
            table: _files_digest(read_table(spark, corpus_dir, table))
            for table in _INPUT_TABLES
        },
    }
    if not checkpoints.has(_LINEAGE_FILE):
        checkpoints.publish_text(_LINEAGE_FILE, json.dumps(lineage))
    if json.loads(checkpoints.read_text(_LINEAGE_FILE)) != lineage:
        raise ConfigurationError(
            f"{work_dir} holds a run with other input files or stages; name a new folder"
        )

    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in stages:
        if not checkpoints.has(f"{name}.json"):
            folder = f"{name}-{uuid4().hex}"
            with scratch_scope(spark):
                row_count = materialized(
                    stage(spark, docs, corpus_dir), f"{work_dir}/{folder}"
                ).count()
            checkpoints.publish_text(
                f"{name}.json", json.dumps({"folder": folder, "rows": row_count})
            )
        checkpoint = json.loads(checkpoints.read_text(f"{name}.json"))
        result = StageResult(
            name, f"{work_dir}/{checkpoint['folder']}", checkpoint["rows"]
        )
        docs = spark.read.parquet(result.path)
        yield result


def _files_digest(df: DataFrame) -> int | None:
    """Return a digest that changes when a file with rows is added, removed or rewritten. No data columns are read."""
    file_hashes_df = df.select(
        xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
    )
    return file_hashes_df.toDF("digest").distinct().agg(bit_xor("digest")).first()[0]
