"""Raw logs bundled with the inputs needed to decode them."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from blockweir.sources.blocks import BlockRange, in_blocks
from blockweir.sources.catalog import Catalog


@dataclass(frozen=True)
class Feed:
    """Raw logs from a fetcher, the canonical block headers, and the catalog."""

    logs: DataFrame
    headers: DataFrame
    catalog: Catalog

    def within(self, *ranges: BlockRange) -> "Feed":
        """Return a copy with the logs and headers filtered to the given block ranges."""
        block_filter = in_blocks(*ranges)
        return replace(
            self,
            logs=self.logs.filter(block_filter),
            headers=self.headers.filter(block_filter),
        )

    def only(self, table_names: Collection[str]) -> "Feed":
        """Return a copy with the catalog restricted to the given event tables."""
        return replace(self, catalog=self.catalog.only(table_names))
