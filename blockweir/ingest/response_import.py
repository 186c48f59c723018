"""Incrementally import a folder of node responses, loading each file once."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_list, count, inline, when
from pyspark.sql.types import ArrayType

from blockweir.operators.combine import upsert
from blockweir.sources.files import Folder
from blockweir.sources.inputs import FILES_PER_BATCH, literal_table
from blockweir.sources.node_responses import read_responses
from blockweir.sources.schemas import LONG, SCHEMAS, TEXT, struct
from blockweir.sources.scratch import materialized, scratch_folder
from blockweir.sources.stored import SnapshotTable

_FAILURE_SCHEMA = struct(reason=TEXT, responses=LONG, detail=TEXT)
_FILES_SCHEMA = struct(
    file=TEXT, size=LONG, rows=LONG, failures=ArrayType(_FAILURE_SCHEMA)
)


class ResponseImporter:
    """Appends to ``<folder>/<table>.parquet`` and tracks import state in ``<folder>/imports/<table>``.

    The table remains a plain Parquet folder so that both batch and streaming jobs can read it. Each batch is
    staged, committed to the import state, and only then moved into the table. A failure before the commit
    has no visible effect; after the commit, the next run moves any remaining staged files.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str = "raw_logs"):
        self._spark = spark
        self._table = table
        self._target = Folder(spark, f"{folder}/{table}.parquet")
        self._records = f"{folder}/imports/{table}"
        self._files = SnapshotTable(spark, f"{self._records}/files", _FILES_SCHEMA)

    def run(self, source_path: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Import new files at or under ``source_path``.

        Valid responses are imported even if others in the same file failed. A file that produced no rows is
        retried when its size changes, and an empty file is assumed to still be in the process of being written.
        """
        self._move_in()
        listing = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source_path)
        )
        listing = listing.select(
            col("_metadata.file_path").alias("file"), "length", "path"
        )
        is_new = col("size").isNull() | (col("rows") == 0) & (
            col("size") != col("length")
        )
        new_files = (
            listing.join(self._files.read(), "file", "left")
            .filter(is_new)
            .select(listing.columns)
        )
        with scratch_folder(self._spark, "import") as scratch_dir:
            new_files, last_file = materialized(new_files, f"{scratch_dir}/files"), ""
            while (
                batch := new_files.filter(col("file") > last_file)
                .orderBy("file")
                .take(files_per_batch)
            ):
                files = literal_table(
                    self._spark,
                    [(row.file, row.length) for row in batch],
                    "file string, size long",
                )
                self._import(
                    read_responses(
                        self._spark, self._table, [row.path for row in batch]
                    ),
                    files,
                )
                last_file = batch[-1].file

    def files(self) -> DataFrame:
        """Return every processed file with its ``size`` and the number of ``rows`` it produced."""
        return self._files.read().drop("failures")

    def quarantine(self) -> DataFrame:
        """Return failure counts and a sample ``detail`` per ``file`` and ``reason``. Each failure leaves a data gap."""
        return self._files.read().select("file", inline("failures"))

    def _import(self, responses: DataFrame, files: DataFrame) -> None:
        with scratch_folder(self._spark, "responses") as scratch_dir:
            responses = materialized(responses, f"{scratch_dir}/parsed")
            staging_dir = f"staged-{uuid4().hex}"
            responses.select(inline("rows")).to(SCHEMAS[self._table]).write.parquet(
                f"{self._records}/{staging_dir}"
            )
            file_stats = files.join(
                _summarize_by_file(responses), "file", "left"
            ).fillna({"rows": 0})
            self._files.replace(
                upsert(self._files.read(), file_stats, "file"), {"staged": staging_dir}
            )
        self._move_in()

    def _move_in(self) -> None:
        if dir_name := self._files.notes().get("staged"):
            staging_dir = Folder(self._spark, f"{self._records}/{dir_name}")
            for file_name in staging_dir.names():
                if file_name.endswith(".parquet"):
                    staging_dir.hand_over(file_name, self._target)


def _summarize_by_file(responses: DataFrame) -> DataFrame:
    """Return each file's row count and a summary of its failures by reason."""
    by_reason = responses.groupBy("file", "reason").agg(
        count("*").alias("responses"),
        F.min("detail").alias("detail"),
        F.sum(array_size("rows")).alias("rows"),
    )
    failure = when(col("reason").isNotNull(), F.struct(*_FAILURE_SCHEMA.names))
    return by_reason.groupBy("file").agg(
        F.sum("rows").alias("rows"), collect_list(failure).alias("failures")
    )
