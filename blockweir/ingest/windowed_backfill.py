"""Resumable backfill with per-window checkpoints."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from blockweir.errors import ConfigurationError
from blockweir.functions.events import LOG_KEY, window_start
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.routing import route_logs
from blockweir.sources.blocks import (
    BUCKET_BLOCKS,
    FETCH_WINDOW_BLOCKS,
    MAX_BLOCK_NUMBER,
    BlockRange,
    in_blocks,
)
from blockweir.sources.schemas import LONG, struct
from blockweir.sources.scratch import materialized, scratch_folder
from blockweir.sources.stored import SnapshotTable

_PROGRESS_SCHEMA = struct(window_start=LONG, deliveries=LONG, logs=LONG, skipped=LONG)

_log = logging.getLogger(__name__)


class WindowedBackfill:
    """Backfills an event store window by window, checkpointing each window once its events are stored.

    A window left partially written by an interrupted run has no checkpoint, so it is reprocessed and
    overwritten. A window is also reprocessed if more logs have arrived since its checkpoint.
    """

    def __init__(
        self,
        store: EventStore,
        logs: DataFrame,
        headers: DataFrame,
        window_blocks: int = FETCH_WINDOW_BLOCKS,
    ):
        if window_blocks < 1:
            raise ConfigurationError("a window must be at least one block long")
        self._store = store
        self._logs = logs
        self._headers = headers
        self._window_blocks = window_blocks
        self._window = window_start(window_blocks).alias("window_start")
        self._progress = SnapshotTable(
            store.spark,
            f"{store.folder}/backfill_progress/{window_blocks}",
            _PROGRESS_SCHEMA,
        )

    def pending(self) -> DataFrame:
        """Return the ``window_start`` of every unfinished window that contains logs."""
        return self._windows().filter("NOT is_finished").select("window_start")

    def run(
        self, windows_per_step: int | None = None, max_windows: int | None = None
    ) -> None:
        """Process the pending windows in order, stopping after ``max_windows`` if set.

        Adjacent pending windows are batched to amortize Spark job overhead. By default, a batch has as many
        windows as fit in one partition of the event tables.
        """
        windows_per_step = windows_per_step or max(
            1, BUCKET_BLOCKS // self._window_blocks
        )
        remaining = math.inf if max_windows is None else max_windows
        from_block = 0
        with scratch_folder(self._store.spark, "windows") as scratch_dir:
            windows = materialized(self._windows(), f"{scratch_dir}/all")
            while remaining and (
                step := self._next_step(
                    windows, from_block, min(windows_per_step, remaining)
                )
            ):
                blocks, num_windows = step
                self._store.backfill(self._logs, self._headers, blocks)
                other_checkpoints = self._progress.read().filter(
                    f"NOT ({blocks.as_sql('window_start')})"
                )
                self._progress.replace(
                    other_checkpoints.unionByName(self._census(blocks))
                )
                _log.info(
                    "finished %d windows, blocks %d to %d",
                    num_windows,
                    blocks.first,
                    blocks.last,
                )
                remaining, from_block = remaining - num_windows, blocks.last + 1

    def summary(self) -> DataFrame:
        """Return the ``logs``, ``stored``, ``rejected`` and ``skipped`` counts for each finished window."""
        stored_counts = (
            self._store.events().groupBy(self._window).agg(count("*").alias("stored"))
        )
        rejected_counts = (
            self._store.quarantine()
            .groupBy(self._window)
            .agg(count("*").alias("rejected"))
        )
        return (
            self._progress.read()
            .join(stored_counts, "window_start", "left")
            .join(rejected_counts, "window_start", "left")
            .fillna(0)
            .select("window_start", "logs", "stored", "rejected", "skipped")
        )

    def _windows(self) -> DataFrame:
        """Return ``window_start`` and ``is_finished`` for every known window."""
        windows = (
            self._logs.groupBy(self._window)
            .count()
            .join(self._progress.read(), "window_start", "full")
        )
        return windows.fillna(0).select(
            "window_start", (col("count") <= col("deliveries")).alias("is_finished")
        )

    def _next_step(
        self, windows: DataFrame, from_block: int, limit: int
    ) -> tuple[BlockRange, int] | None:
        """Return the block range and count of up to ``limit`` pending windows, stopping at the next finished one."""
        start = col("window_start")
        pending = windows.filter(~col("is_finished") & (start >= from_block))
        first_start = pending.agg(F.min(start)).first()[0]
        if first_start is None:
            return None
        next_finished = (
            windows.filter(col("is_finished") & (start > first_start))
            .agg(F.min(start))
            .scalar()
        )
        step_df = (
            pending.filter(start < coalesce(next_finished, lit(MAX_BLOCK_NUMBER)))
            .orderBy(start)
            .limit(limit)
        )
        last_start, num_windows = step_df.agg(F.max(start), count("*")).first()
        return (
            BlockRange(first_start, last_start + self._window_blocks - 1),
            num_windows,
        )

    def _census(self, blocks: BlockRange) -> DataFrame:
        return (
            route_logs(self._logs.filter(in_blocks(blocks)), self._store.catalog)
            .groupBy(*LOG_KEY, col("table_name").isNull().alias("is_skipped"))
            .count()
            .groupBy(self._window)
            .agg(
                F.sum("count").alias("deliveries"),
                count("*").alias("logs"),
                count_if("is_skipped").alias("skipped"),
            )
        )
