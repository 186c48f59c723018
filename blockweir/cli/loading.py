"""Commands that load and maintain a store. All of them are safe to rerun."""

from argparse import Namespace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blockweir.cli.common import (
    EXIT_FAILED,
    add_command,
    block_options,
    get_block_range,
    data_option,
    output_result,
    output_options,
    store_option,
)
from blockweir.errors import ConfigurationError
from blockweir.ingest.allocation_store import AllocationStore
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.history_store import HistoryStore
from blockweir.ingest.quarantine import QUARANTINE
from blockweir.ingest.reorg import UnfinalisedTip, with_remined_block
from blockweir.ingest.response_import import ResponseImporter
from blockweir.ingest.windowed_backfill import WindowedBackfill
from blockweir.sources.blocks import FETCH_WINDOW_BLOCKS, MAX_BLOCK_NUMBER
from blockweir.sources.bucketed import write_buckets
from blockweir.sources.catalog import Catalog
from blockweir.sources.dataset import Dataset
from blockweir.sources.event_tables import event_listing
from blockweir.sources.inputs import FILES_PER_BATCH
from blockweir.sources.node_responses import RESULT_TYPES
from blockweir.sources.project import diff_catalogs, load_project
from blockweir.sources.stored import BlockTable, open_table, read_stored
from blockweir.streaming.fetch_lag import stream_fetch_lag
from blockweir.streaming.ingest import stream_logs
from blockweir.streaming.live import (
    MAIN_VIEWS,
    VIEWS,
    stream_logs_to_queue,
    stream_logs_to_views,
    read_view,
)
from blockweir.streaming.runtime import StreamingJob
from blockweir.streaming.state import get_state_store_sizes

_STREAMING_JOBS = ("logs", "logs_to_views", "logs_to_queue", "fetch_lag", *VIEWS)


def add_commands(subparsers: Any) -> None:
    """Register the ingestion and maintenance subcommands."""
    path_options = data_option, store_option

    parser = add_command(subparsers, catalog, data_option)
    parser.add_argument(
        "manifest",
        type=Path,
        help="TOML file that lists the contracts and their ABI files",
    )
    parser.add_argument(
        "--compare",
        action="store_true",
        help="only list how the stored catalog differs",
    )

    parser = add_command(subparsers, import_responses, data_option, output_options)
    parser.add_argument("table", choices=RESULT_TYPES)
    parser.add_argument(
        "responses", help="a file or folder with one JSON-RPC response on each line"
    )

    add_command(subparsers, backfill, *path_options, block_options)

    parser = add_command(subparsers, backfill_windows, *path_options)
    parser.add_argument(
        "--window", type=int, default=FETCH_WINDOW_BLOCKS, metavar="BLOCKS"
    )
    parser.add_argument(
        "--windows-per-step",
        type=int,
        metavar="N",
        help="default: about a month of blocks",
    )

    add_command(subparsers, retry_quarantine, *path_options)

    parser = add_command(subparsers, allow, *path_options)
    parser.add_argument("contract_alias")
    parser.add_argument("event_name")

    parser = add_command(subparsers, upgrade, *path_options)
    parser.add_argument("contract_alias")
    parser.add_argument(
        "manifest",
        type=Path,
        help="TOML file with the contract's new ABI file and allowlist",
    )
    parser.add_argument(
        "--at-block",
        type=int,
        required=True,
        metavar="N",
        help="first block of the new interface",
    )

    parser = add_command(subparsers, follow, *path_options)
    parser.add_argument("job", choices=_STREAMING_JOBS)
    parser.add_argument(
        "--views",
        nargs="+",
        choices=VIEWS,
        default=MAIN_VIEWS,
        help="those of logs_to_views",
    )
    parser.add_argument(
        "--interval",
        help="such as '30 seconds'; without it the job stops when it has caught up",
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    add_command(subparsers, state, store_option, output_options).add_argument(
        "job", choices=_STREAMING_JOBS
    )

    add_command(subparsers, import_history, *path_options)
    parser = add_command(subparsers, seal, *path_options)
    parser.add_argument(
        "--through-block",
        type=int,
        default=MAX_BLOCK_NUMBER,
        metavar="N",
        help="last final block",
    )
    add_command(subparsers, repair, *path_options, output_options)
    add_command(subparsers, roll_back, *path_options, block_options, output_options)
    add_command(subparsers, merge_allocations, *path_options, output_options)

    parser = add_command(subparsers, bucket_history, *path_options)
    parser.add_argument(
        "--buckets", type=int, metavar="N", help="default: one per shuffle partition"
    )

    parser = add_command(
        subparsers, events, *path_options, block_options, output_options
    )
    parser.add_argument("table", help=f"the name of an event table, or {QUARANTINE}")

    parser = add_command(subparsers, view, store_option, output_options)
    parser.add_argument("name", choices=VIEWS)
    parser.add_argument(
        "--job", choices=["logs_to_views", "logs_to_queue"], default="logs_to_views"
    )

    for handler, options in ((show, output_options), (compact, block_options)):
        add_command(subparsers, handler, options).add_argument(
            "table", help="the folder of a stored table"
        )


def catalog(spark: SparkSession, args: Namespace) -> int:
    """Build the two catalog tables from a TOML manifest and ABI files, or diff against the stored catalog."""
    project = load_project(args.manifest)
    if not args.compare:
        project.write(spark, args.data)
        return 0
    changes = diff_catalogs(Catalog.read(spark, args.data), project)
    print("\n".join(changes) or "no changes")
    return EXIT_FAILED if changes else 0


def import_responses(spark: SparkSession, args: Namespace) -> int:
    """Append new JSON-RPC response files to the raw logs or block headers, and list quarantined responses."""
    importer = ResponseImporter(spark, args.data, args.table)
    importer.run(args.responses)
    if importer.quarantine().isEmpty():
        return 0
    output_result(importer.quarantine(), args)
    return EXIT_FAILED


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Decode a block range, overwrite that range in the event and quarantine tables, and print counts."""
    data = Dataset(spark, args.data)
    report = EventStore(spark, args.store, data.catalog).backfill(
        data.logs, data.headers, get_block_range(args)
    )
    print(
        "\n".join(
            f"{metric} {subject}: {count:,}" for metric, subject, count in report.rows()
        )
    )


def backfill_windows(spark: SparkSession, args: Namespace) -> None:
    """Backfill all blocks in windows, skipping windows completed by an earlier run."""
    data = Dataset(spark, args.data)
    store = EventStore(spark, args.store, data.catalog)
    WindowedBackfill(store, data.logs, data.headers, args.window).run(
        args.windows_per_step
    )


def retry_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined logs whose block headers are now available."""
    data = Dataset(spark, args.data)
    EventStore(spark, args.store, data.catalog).retry_quarantine(data.headers)


def allow(spark: SparkSession, args: Namespace) -> None:
    """Add an event declared in the ABI to the allowlist, and backfill only its table."""
    data = Dataset(spark, args.data)
    store = EventStore(spark, args.store, data.catalog)
    store.extend_allowlist(
        data.logs, data.headers, args.contract_alias, args.event_name
    )


def upgrade(spark: SparkSession, args: Namespace) -> None:
    """Apply a new contract ABI starting at a given block, list the changes, and backfill only the new tables."""
    data = Dataset(spark, args.data)
    store = EventStore(spark, args.store, data.catalog)
    (new_version,) = load_project(args.manifest).versions(args.contract_alias)
    changes = store.upgrade(
        args.contract_alias, new_version.declared, new_version.allowlist, args.at_block
    )
    store.add_new(
        data.logs,
        data.headers,
        [name for name, change in changes.items() if change in ("added", "changed")],
    )
    print("\n".join(f"{change} {name}" for name, change in changes.items()))


def follow(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming files to keep the event tables or live views up to date."""
    data = Dataset(spark, args.data)

    def read_stream(table: str) -> DataFrame:
        return data.follow(table, args.files_per_batch)

    with StreamingJob(f"{args.store}/live/{args.job}", args.interval) as job:
        if args.job == "logs":
            stream_logs(
                read_stream("raw_logs"),
                data,
                EventStore(spark, args.store, data.catalog),
                job,
            )
        elif args.job == "logs_to_views":
            stream_logs_to_views(read_stream("raw_logs"), data, job, args.views)
        elif args.job == "logs_to_queue":
            stream_logs_to_queue(read_stream("raw_logs"), data, job)
        elif args.job == "fetch_lag":
            stream_fetch_lag(read_stream("raw_logs"), read_stream("block_headers"), job)
        else:
            VIEWS[args.job].follow(
                *(read_stream(table.name) for table in VIEWS[args.job].tables), job
            )
        job.run()


def state(spark: SparkSession, args: Namespace) -> None:
    """Count the entries in each state store of a streaming job, in total and in its largest partition."""
    output_result(get_state_store_sizes(spark, f"{args.store}/live/{args.job}"), args)


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Copy existing history tables into the store as the initial load for sealing and repair."""
    HistoryStore(spark, args.store).import_history(
        Dataset(spark, args.data).all_history()
    )


def seal(spark: SparkSession, args: Namespace) -> None:
    """Append events from the chain tip to the store's history tables."""
    HistoryStore(spark, args.store).seal(
        Dataset(spark, args.data).feed, args.through_block
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Insert missing events from refetched logs into the store's history tables, and list them."""
    output_result(
        event_listing(
            HistoryStore(spark, args.store).repair(Dataset(spark, args.data).feed)
        ),
        args,
    )


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Store the unfinalised chain tip, then delete and list its logs from blocks orphaned by a reorg."""
    feed = Dataset(spark, args.data).feed.within(get_block_range(args))
    tip = UnfinalisedTip(spark, args.store)
    tip.add_new(feed.logs, feed.catalog)
    output_result(
        with_remined_block(tip.roll_back(feed.headers), feed.logs, feed.headers), args
    )


def merge_allocations(spark: SparkSession, args: Namespace) -> None:
    """Merge the chain tip into the allocations table, building the table from history on the first run."""
    data = Dataset(spark, args.data)
    store = AllocationStore(spark, args.store)
    if not store.is_built():
        store.build(data.allocations, data.rewards, data.fees)
    store.merge(data.feed)
    output_result(store.read(), args)


def bucket_history(spark: SparkSession, args: Namespace) -> None:
    """Write copies of the allocation, reward and fee history, bucketed by allocation to avoid shuffles in joins."""
    write_buckets(Dataset(spark, args.data), args.store, args.buckets)


def events(spark: SparkSession, args: Namespace) -> None:
    """Print or export the stored rows of an event table or the quarantine table."""
    store = EventStore(spark, args.store, Catalog.read(spark, args.data))
    block_range = get_block_range(args)
    if not store.exists():
        raise ConfigurationError(f"there is no table of events under {args.store}")
    output_result(
        (
            store.quarantine(block_range)
            if args.table == QUARANTINE
            else store.table(args.table, block_range)
        ),
        args,
    )


def view(spark: SparkSession, args: Namespace) -> None:
    """Print or export a live view maintained from the raw log stream."""
    output_result(read_view(spark, f"{args.store}/live/{args.job}", args.name), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current rows of a stored table."""
    output_result(read_stored(spark, args.table), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a block range of a stored table into fewer files, and list its unreferenced directories."""
    table = open_table(spark, args.table)
    if isinstance(table, BlockTable):
        table.replace(
            table.clustered(table.read(get_block_range(args))), get_block_range(args)
        )
    print("\n".join(table.unused_folders()))
