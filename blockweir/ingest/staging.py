"""Stage decoded rows so that multiple tables can share one decoding pass.

A Spark write has a single schema, but sealing writes to seven tables and assigns sequence numbers in each.
Staging the decoded rows, partitioned by destination, lets each table read only its own partition, so the
raw logs are scanned and shuffled once rather than once per table.
"""

from pyspark.sql import DataFrame

from blockweir.sources.files import Folder
from blockweir.sources.stored import clustered

DESTINATION = "destination"


class StagingArea:
    """Stages rows under ``path``, partitioned by ``destination`` and clustered by block bucket."""

    def __init__(self, rows: DataFrame, path: str, bucket_blocks: int):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._path = path
        sorted_df = clustered(rows, bucket_blocks, DESTINATION).sortWithinPartitions(
            DESTINATION, "block_number"
        )
        sorted_df.write.parquet(path, partitionBy=DESTINATION)
        self._folders = set(Folder(self._spark, path).names())

    def rows_for(self, destination: str) -> DataFrame | None:
        """Return the staged rows for ``destination``, or None if there are none."""
        partition_dir = f"{DESTINATION}={destination}"
        return (
            self._read(f"{self._path}/{partition_dir}")
            if partition_dir in self._folders
            else None
        )

    def all_rows(self) -> DataFrame:
        """Return the staged rows for all destinations."""
        return self._read(self._path)

    def _read(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(path)
        )
