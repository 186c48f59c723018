"""End-to-end streaming pipeline from sealed history and raw logs to materialized views.

One query persists the logs. Each view runs as a separate query, with its own checkpoint, over the sealed history and
the stored events that follow it. Stopping between storing an event and updating a view therefore loses no data, and a
view added to an existing job backfills from the beginning.
"""

from collections.abc import Callable, Collection, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockweir.errors import RefusedRequestError
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.live_queue import QUEUE_TABLES
from blockweir.ingest.tip import to_history_rows, unsealed_blocks, union_with_tip
from blockweir.sources.catalog import Catalog
from blockweir.sources.dataset import Dataset
from blockweir.sources.event_tables import pack_values
from blockweir.sources.files import Folder
from blockweir.sources.schemas import (
    ALLOCATIONS,
    CURATION,
    DISPUTES,
    ESCROW,
    FEES,
    REWARDS,
    TRANSFERS,
    HistoryTable,
)
from blockweir.sources.stored import read_stored
from blockweir.streaming.allocations import (
    follow_allocation_states,
    follow_current_allocations,
)
from blockweir.streaming.disputes import follow_dispute_outcomes
from blockweir.streaming.epochs import follow_epoch_boundaries, follow_epoch_totals
from blockweir.streaming.ingest import store_logs
from blockweir.streaming.queue import follow_check_figures, follow_port_queue
from blockweir.streaming.runtime import StreamingJob, LiveView
from blockweir.streaming.service import follow_open_allocations
from blockweir.streaming.views import (
    follow_deployment_signal,
    follow_escrow_ledger,
    follow_token_balances,
)


class ViewDefinition(NamedTuple):
    """Definition of a live view. ``follow`` starts it, given one stream per entry in ``tables`` and then the job."""

    follow: Callable[..., LiveView]
    tables: Sequence[HistoryTable]


VIEWS = {
    "deployment_signal": ViewDefinition(follow_deployment_signal, [CURATION]),
    "allocation_states": ViewDefinition(
        follow_allocation_states, [ALLOCATIONS, REWARDS, FEES, CURATION]
    ),
    "epoch_totals": ViewDefinition(
        follow_epoch_totals, [ALLOCATIONS, REWARDS, FEES, CURATION]
    ),
    "dispute_outcomes": ViewDefinition(follow_dispute_outcomes, [DISPUTES]),
    "escrow_ledger": ViewDefinition(follow_escrow_ledger, [ESCROW]),
    "port_queue": ViewDefinition(follow_port_queue, [CURATION, ALLOCATIONS]),
    "open_allocations": ViewDefinition(follow_open_allocations, [ALLOCATIONS]),
    "epoch_boundaries": ViewDefinition(follow_epoch_boundaries, [ALLOCATIONS, REWARDS]),
    "check_figures": ViewDefinition(follow_check_figures, [CURATION, ALLOCATIONS]),
    "current_allocations": ViewDefinition(
        follow_current_allocations, [ALLOCATIONS, REWARDS, FEES]
    ),
    "holder_balances": ViewDefinition(follow_token_balances, [TRANSFERS]),
}
MAIN_VIEWS = (
    "deployment_signal",
    "allocation_states",
    "epoch_totals",
    "dispute_outcomes",
    "escrow_ledger",
)


def stream_logs_to_views(
    logs: DataFrame,
    sealed: Dataset,
    job: StreamingJob,
    names: Collection[str] = MAIN_VIEWS,
) -> dict[str, LiveView]:
    """Write all logs in the catalog to an ``EventStore`` in the job's folder and maintain the named views."""
    if unknown_views := set(names) - VIEWS.keys():
        raise RefusedRequestError(
            f"there are no live views named {sorted(unknown_views)}"
        )
    get_stream = _make_table_stream_factory(logs, sealed, sealed.catalog, job)
    return {
        name: VIEWS[name].follow(*map(get_stream, VIEWS[name].tables), job.within(name))
        for name in dict.fromkeys(names)
    }


def stream_logs_to_queue(
    logs: DataFrame, sealed: Dataset, job: StreamingJob
) -> LiveView:
    """Maintain only the ``port_queue`` view, persisting just the logs it needs."""
    get_stream = _make_table_stream_factory(
        logs, sealed, sealed.catalog.only(QUEUE_TABLES), job
    )
    return follow_port_queue(
        get_stream(CURATION), get_stream(ALLOCATIONS), job.within("port_queue")
    )


def read_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a view's latest stored result. The job in ``folder`` may be running, in this or another application."""
    return read_stored(spark, StreamingJob(folder).within(name).result_path)


def _make_table_stream_factory(
    logs: DataFrame, sealed: Dataset, catalog: Catalog, job: StreamingJob
) -> Callable[[HistoryTable], DataFrame]:
    store = EventStore(sealed.spark, job.folder, catalog)
    stored_events = store_logs(logs, sealed, store, job.within("ingest"))
    boundary_folder = Folder(sealed.spark, f"{job.folder}/first_unsealed")

    @cache
    def get_stream(table: HistoryTable) -> DataFrame:
        # Pin the sealed/tip boundary on first use so that events sealed later are not double-counted.
        if not boundary_folder.has(table.name):
            boundary_folder.publish_text(
                table.name, str(unsealed_blocks(sealed.history(table)).first)
            )
        is_tip = col("block_number") >= int(boundary_folder.read_text(table.name))
        tip = pack_values(
            stored_events.filter(is_tip), store.catalog.only(table.event_tables)
        )
        return union_with_tip(
            sealed.follow(table.name).filter(~is_tip),
            to_history_rows(tip, table, store.catalog),
        )

    return get_stream
