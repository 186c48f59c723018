"""Shared streaming runtime for running chained queries and materializing aggregates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blockweir.operators.combine import union_all
from blockweir.operators.joins import split_by_key_filter, anti_join
from blockweir.sources.inputs import read_parquet_stream
from blockweir.sources.scratch import scratch_folder
from blockweir.sources.stored import COMPRESSION, SnapshotTable

# How often a downstream query polls for upstream output.
_CHAINED_TRIGGER_INTERVAL = "250 milliseconds"


@dataclass(frozen=True)
class StreamingJob:
    """Streaming queries with their checkpoints and tables under ``folder``. Exiting a ``with`` block stops them.

    The first query triggers every ``interval``, or processes the available input and terminates if none is set. Each
    later query reads the output of an upstream query in whole micro-batches, so it never sees a partial batch.
    """

    folder: str
    interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries:
            query.stop()

    @property
    def result_path(self) -> str:
        """Path of the job's result table."""
        return f"{self.folder}/result"

    def within(self, name: str) -> Self:
        """Return a copy of this job that is scoped to a subfolder and shares the same query list."""
        return replace(self, folder=f"{self.folder}/{name}")

    def append(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append each row of ``df`` to a file sink exactly once, and return the output as a stream."""
        writer = df.writeStream.format("parquet").options(
            path=path, compression=COMPRESSION
        )
        self._start(writer.partitionBy(*partition_by), "append")
        schema_df = df.select(*df.drop(*partition_by).columns, *partition_by)
        return read_parquet_stream(df.sparkSession, path, schema_df.schema)

    def on_changes(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame], None],
        output_mode: str = "update",
    ) -> None:
        """Call ``write_batch`` on each non-empty micro-batch. The last batch may be replayed after a restart.

        Each batch is staged to Parquet first, so state is updated once however often ``write_batch`` reads it, and
        Spark knows whether it is small enough to broadcast.
        """
        spark = df.sparkSession

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_folder(spark, "batch") as folder:
                batch_df.write.parquet(f"{folder}/rows", compression=COMPRESSION)
                staged_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
                if not staged_df.isEmpty():
                    write_batch(staged_df)

        self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            "changes",
        )

    def catch_up(self) -> None:
        """Wait for each query, in order, to process all available input. Query failures are propagated."""
        for query in self.queries:
            query.processAllAvailable()
            if not self.interval and query is self.queries[0]:
                query.awaitTermination()

    def run(self) -> None:
        """Run until a query terminates, or until caught up if no interval is set, then stop all queries."""
        with self:
            if not self.interval:
                return self.catch_up()
            while not any(query.awaitTermination(1) for query in self.queries):
                pass

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        interval = _CHAINED_TRIGGER_INTERVAL if self.queries else self.interval
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        self.queries.append(
            writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
        )


@dataclass(frozen=True)
class LiveView:
    """A running job and a reader for its latest stored result."""

    job: StreamingJob
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Process all available input, stop the job and return its result."""
        with self.job:
            self.job.catch_up()
        return self.read()


def create_result_table(job: StreamingJob, schema_df: DataFrame) -> SnapshotTable:
    """Create the job's result table with the schema of ``schema_df``. It reads as empty before the first batch."""
    result = SnapshotTable(schema_df.sparkSession, job.result_path, schema_df.schema)
    result.create()
    return result


def materialize_aggregate(
    aggregate: DataFrame,
    key: str,
    job: StreamingJob,
    shown: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveView:
    """Materialize a streaming aggregate after applying the ``shown`` transform, which may filter out rows.

    Spark holds the state and emits complete values for the keys that a batch changed, so writing a batch is
    idempotent. Only rows that may have changed are joined; the rest are copied from the previous result.
    """
    result = create_result_table(job, shown(aggregate))

    def write_batch(updates: DataFrame) -> None:
        maybe_changed, unchanged = split_by_key_filter(result.read(), updates, key)
        result.replace(
            union_all(
                [unchanged, anti_join(maybe_changed, updates, key), shown(updates)]
            )
        )

    job.on_changes(aggregate, write_batch)
    return LiveView(job, result.read)
