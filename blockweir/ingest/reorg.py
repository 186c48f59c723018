"""Store the unfinalised tip before block headers arrive, and roll back orphaned logs after a reorg."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from blockweir.functions.events import LOG_KEY
from blockweir.ingest.decoding import decode_values, filter_well_formed_logs
from blockweir.operators.joins import lookup_join, semi_join
from blockweir.sources.blocks import NO_BLOCKS, find_block_clusters, block_span
from blockweir.sources.catalog import Catalog
from blockweir.sources.schemas import LONG, TEXT, struct
from blockweir.sources.scratch import materialized
from blockweir.sources.stored import BlockTable

_SCHEMA = struct(
    block_number=LONG,
    block_hash=TEXT,
    log_index=LONG,
    table_name=TEXT,
    tx_hash=TEXT,
    address=TEXT,
    values=ArrayType(TEXT),
)


class UnfinalisedTip:
    """Stores decoded logs from all forks under ``<folder>/unfinalised_tip``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BlockTable(spark, f"{folder}/unfinalised_tip", _SCHEMA)

    def add_new(self, logs: DataFrame, catalog: Catalog) -> None:
        """Append allowlisted, well-formed logs that are not already stored, without checking headers."""
        blocks = block_span(logs)
        decoded_df = (
            filter_well_formed_logs(logs, catalog)
            .withColumn("values", decode_values(catalog))
            .select(_SCHEMA.names)
        )
        new_df = decoded_df.join(self.table.read(blocks), list(LOG_KEY), "left_anti")
        self.table.append(self.table.clustered(new_df), blocks)

    def roll_back(self, headers: DataFrame) -> DataFrame:
        """Delete logs whose block hash differs from the header's, and return them with the canonical hash.

        Logs in blocks without a header are kept, because the canonical hash is not known yet.
        """
        canonical_hashes = headers.select(
            "block_number", col("block_hash").alias("canonical_hash")
        ).distinct()
        orphans = materialized(
            self.table.read()
            .select(*LOG_KEY, "table_name", "tx_hash")
            .join(canonical_hashes, "block_number")
            .filter(col("block_hash") != col("canonical_hash"))
        )
        for blocks in find_block_clusters(orphans, self.table.bucket_blocks):
            if blocks != NO_BLOCKS:
                self.table.replace(
                    self.table.read(blocks).join(orphans, list(LOG_KEY), "left_anti"),
                    blocks,
                )
        return orphans


def with_remined_block(
    orphans: DataFrame, logs: DataFrame, headers: DataFrame
) -> DataFrame:
    """Add ``remined_block``: the first canonical block with a log from the orphan's transaction, or null."""
    join_keys = ["block_number", "block_hash"]
    tx_blocks = semi_join(
        logs.select("tx_hash", *join_keys), orphans, "tx_hash"
    ).distinct()
    canonical_blocks = tx_blocks.join(
        headers.select(join_keys).distinct(), join_keys, "left_semi"
    )
    remined_blocks = canonical_blocks.groupBy("tx_hash").agg(
        F.min("block_number").alias("remined_block")
    )
    return lookup_join(orphans, remined_blocks, "tx_hash").select(
        *orphans.columns, "remined_block"
    )
