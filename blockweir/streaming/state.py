"""State store size and skew metrics for streaming jobs. State never expires, so its growth should be monitored."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blockweir.errors import ConfigurationError
from blockweir.operators.combine import union_all
from blockweir.sources.files import Folder
from blockweir.sources.inputs import literal_table

_STATE_SIZE_SCHEMA = (
    "query string, operator_id long, operator string, store string, batch long, partitions long, "
    "entries long, largest_partition long"
)


def get_state_store_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total ``entries`` and ``largest_partition`` size of each state store of the job in ``folder``.

    Entries are counted from the checkpoints, one task per partition, as of each query's last committed ``batch``,
    so the job may be running or stopped. Stateless queries and queries with no committed batch produce no rows.
    """
    checkpoints = dict(_iter_checkpoints(spark, folder))
    if not checkpoints:
        raise ConfigurationError(f"no streaming job has run in {folder}")
    size_dfs = [literal_table(spark, [], _STATE_SIZE_SCHEMA)]
    for query_name, path in checkpoints.items():
        batch_ids = [
            int(name)
            for name in Folder(spark, f"{path}/commits").names()
            if name.isdigit()
        ]
        if batch_ids and Folder(spark, path).has("state"):
            stores = spark.read.format("state-metadata").load(path).collect()
            size_dfs += [
                _count_state_entries(spark, query_name, path, store, max(batch_ids))
                for store in stores
            ]
    return union_all(size_dfs).orderBy("query", "operator_id", "store")


def _iter_checkpoints(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Yield each query's name and checkpoint path. A multi-view job keeps checkpoints in one subfolder per view."""
    subfolders = [
        name
        for name in Folder(spark, folder).names()
        if not Folder(spark, f"{folder}/{name}").is_file()
    ]
    for prefix in ["", *(f"{name}/" for name in subfolders)]:
        for name in Folder(spark, f"{folder}/{prefix}checkpoints").names():
            yield prefix + name, f"{folder}/{prefix}checkpoints/{name}"


def _count_state_entries(
    spark: SparkSession, query_name: str, checkpoint: str, store: Row, batch_id: int
) -> DataFrame:
    reader = spark.read.format("statestore")
    entries = reader.load(
        checkpoint,
        operatorId=store.operatorId,
        storeName=store.stateStoreName,
        batchId=batch_id,
    )
    partition_counts = entries.groupBy("partition_id").count()
    return partition_counts.agg(
        lit(query_name).alias("query"),
        lit(store.operatorId).alias("operator_id"),
        lit(store.operatorName).alias("operator"),
        lit(store.stateStoreName).alias("store"),
        lit(batch_id).alias("batch"),
        lit(store.numPartitions).alias("partitions"),
        F.sum("count").alias("entries"),
        F.max("count").alias("largest_partition"),
    ).fillna(0)
