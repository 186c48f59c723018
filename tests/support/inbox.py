"""Simulated file source that feeds a synthetic chain to streaming jobs incrementally."""

from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

from blockweir.sources.dataset import Dataset
from tests.support.chain import Chain, write_table


class StreamSourceSimulator:
    """Buffers selected tables of a chain and appends their rows to the ``data`` dataset in random order."""

    def __init__(
        self, spark: SparkSession, chain: Chain, folder: Path, tables: list[str]
    ):
        self.data = Dataset(spark, str(folder))
        self._chain = chain
        self._folder = folder
        self._waiting = {
            name: Random(5).sample(chain.tables[name], len(chain.tables[name]))
            for name in tables
        }
        for name, rows in chain.tables.items():
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name in tables:
                chain.tables[name] = []
            else:
                self.send(name, rows)

    def deliver(self, fraction: float) -> None:
        for name, rows in self._waiting.items():
            batch_size = int(len(rows) * fraction)
            self.send(name, rows[:batch_size])
            self._chain.tables[name] += rows[:batch_size]
            self._waiting[name] = rows[batch_size:]

    def send(self, table_name: str, rows: list[dict]) -> None:
        folder = self._folder / f"{table_name}.parquet"
        # The file source ignores dot-prefixed files, so the stream never reads a partially written file.
        write_table(folder / ".arriving", table_name, rows)
        (folder / ".arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")

    def send_header(self, block: int) -> None:
        self._chain.header(block)
        self.send("block_headers", self._chain.tables["block_headers"][-1:])

    def streams(self) -> list[DataFrame]:
        return [self.data.follow(name, files_per_batch=1) for name in self._waiting]
