"""A snapshot of the allocation history, bucketed by ``allocation_id``.

Most allocation views group and join three tables on that key. Shuffling them once at write time avoids those
shuffles in every later query. The snapshot is not updated with the history, and Spark cannot split a bucket, so it
is best suited to frequently queried sealed history that is not skewed towards any single allocation.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blockweir.errors import ConfigurationError
from blockweir.session import run_concurrently, get_shuffle_partitions
from blockweir.sources.dataset import Dataset
from blockweir.sources.files import Folder
from blockweir.sources.schemas import ALLOCATIONS, FEES, REWARDS, HistoryTable

BUCKETED_TABLES = (ALLOCATIONS, REWARDS, FEES)

_BUCKET_KEY = "allocation_id"


def write_buckets(dataset: Dataset, store: str, num_buckets: int | None = None) -> None:
    """Write a new snapshot under ``<store>/buckets``. Defaults to one bucket per shuffle partition."""
    spark = dataset.spark
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    snapshot_name = f"copy-{uuid4().hex}"

    def write_table(table: HistoryTable) -> None:
        # Use one task per bucket so that each bucket is written as a single sorted file.
        writer = (
            dataset.history(table)
            .select(table.schema.names)
            .repartition(num_buckets, _BUCKET_KEY)
            .write
        )
        with _temporary_table_name(spark) as temp_table:
            path = Folder(spark, f"{store}/buckets/{snapshot_name}/{table.name}").uri
            writer.bucketBy(num_buckets, _BUCKET_KEY).sortBy(_BUCKET_KEY).saveAsTable(
                temp_table, "parquet", path=path
            )

    run_concurrently(spark, write_table, BUCKETED_TABLES)
    markers = _completion_markers_folder(spark, store)
    markers.publish_text(
        f"{len(markers.names()):06d}.json",
        json.dumps({"copy": snapshot_name, "buckets": num_buckets}),
    )


class BucketedDataset(Dataset):
    """The dataset in ``folder``, with ``BUCKETED_TABLES`` read from the latest completed snapshot under ``store``."""

    def __init__(self, spark: SparkSession, folder: str, store: str):
        super().__init__(spark, folder)
        markers = _completion_markers_folder(spark, store)
        marker_names = [name for name in markers.names() if name.endswith(".json")]
        if not marker_names:
            raise ConfigurationError(f"there is no bucketed history under {store}")
        latest_marker = json.loads(markers.read_text(marker_names[-1]))
        self._copy = f"{store}/buckets/{latest_marker['copy']}"
        self._buckets = latest_marker["buckets"]

    def history(self, table: HistoryTable, check_every_file: bool = False) -> DataFrame:
        if table not in BUCKETED_TABLES:
            return super().history(table, check_every_file)
        location = (
            Folder(self.spark, f"{self._copy}/{table.name}")
            .uri.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(self.spark) as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({table.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({_BUCKET_KEY}) SORTED BY ({_BUCKET_KEY}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            # A union preserves its inputs' bucketing only if the key column has no table qualifier.
            return self.spark.table(temp_table).withMetadata(
                _BUCKET_KEY, {"buckets": self._buckets}
            )


def _completion_markers_folder(spark: SparkSession, store: str) -> Folder:
    return Folder(spark, f"{store}/buckets/_finished")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps its files.
    """
    name = f"blockweir_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
