"""Streaming ingestion of raw logs into the event store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blockweir.functions.events import LOG_KEY, window_start
from blockweir.ingest.decoding import (
    get_canonical_headers,
    decode_error_reason,
    validate_against_headers,
)
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.load_report import load_metrics
from blockweir.ingest.quarantine import (
    NO_HEADER,
    QUARANTINE,
    QUARANTINE_SCHEMA,
    to_storage_rows,
    add_release_records,
)
from blockweir.ingest.routing import filter_listed_logs
from blockweir.sources.blocks import (
    BUCKET_COLUMN,
    FETCH_WINDOW_BLOCKS,
    block_span,
    with_bucket,
)
from blockweir.sources.dataset import Dataset
from blockweir.sources.files import Folder
from blockweir.sources.inputs import read_parquet_stream, read_input, refresh_files
from blockweir.sources.schemas import LONG, TEXT, struct
from blockweir.streaming.runtime import StreamingJob, LiveView

# Name of the observed ``LoadReport`` metrics in each micro-batch's progress report.
LOAD_METRICS_NAME = "load"

# A single task writes an event table's rows for this many blocks, so a batch at the chain tip produces one
# file per table while a backlog is spread across tasks.
_BLOCKS_PER_FILE = 16 * FETCH_WINDOW_BLOCKS

_LOG_WITH_HEADER_SCHEMA = struct(
    **{f.name: f.dataType for f in QUARANTINE_SCHEMA},
    canonical_hash=TEXT,
    block_timestamp=LONG,
)


def stream_logs(
    logs: DataFrame, dataset: Dataset, store: EventStore, job: StreamingJob
) -> LiveView:
    """Write each incoming log once to its event table or the quarantine, using the headers from ``dataset``."""
    store_logs(logs, dataset, store, job)
    return LiveView(job, store.events)


def store_logs(
    logs: DataFrame, dataset: Dataset, store: EventStore, job: StreamingJob
) -> DataFrame:
    """Start writing ``logs`` to the event store and return the stored rows as a stream.

    Logs are deduplicated by key and validation result with no watermark, so replays are safe at any time. Each
    micro-batch is a single write to a file sink partitioned by table. A log that arrives before its header is
    quarantined, then re-enters the stream with the header once it is available. This retry runs on every job start
    and, if the job has a trigger interval, as soon as both the log and the header have arrived.

    A job with a trigger interval runs many small batches, so it only joins headers starting about a month before
    the latest event stored at startup. Older logs are matched to their headers through the quarantine retry.
    """
    headers = read_input(store.spark, dataset.folder, "block_headers")
    retry_folder = Folder(store.spark, f"{job.folder}/retries")
    retry_folder.create()

    def retry_quarantined_logs(candidate_blocks: DataFrame) -> None:
        refresh_files(headers)
        retryable_logs = store.answered_logs(headers, candidate_blocks)
        if not retryable_logs.isEmpty():
            retryable_logs.write.parquet(retry_folder.path, mode="append")

    recent_headers = headers
    if store.exists():
        retry_quarantined_logs(headers)
        if job.interval:
            recent_headers = headers.filter(
                col("block_number")
                >= block_span(store.events()).last - store.bucket_blocks
            )
    checked_logs = filter_listed_logs(logs, store.catalog).withColumn(
        "reason", decode_error_reason(store.catalog)
    )
    new_logs = checked_logs.join(
        get_canonical_headers(recent_headers), "block_number", "left"
    ).select(_LOG_WITH_HEADER_SCHEMA.names)
    retried_logs = read_parquet_stream(
        store.spark, retry_folder.path, _LOG_WITH_HEADER_SCHEMA
    ).withColumn("has_waited", lit(True))
    validated = validate_against_headers(
        new_logs.unionByName(retried_logs, allowMissingColumns=True)
    )
    deduplicated = add_release_records(validated, col("has_waited")).dropDuplicates(
        [*LOG_KEY, "reason"]
    )
    rows = to_storage_rows(deduplicated, store.catalog).repartition(
        "table_name", window_start(_BLOCKS_PER_FILE)
    )
    rows = with_bucket(
        rows.observe(LOAD_METRICS_NAME, *load_metrics(store.catalog)),
        store.bucket_blocks,
    )
    stored = job.append(rows, store.sink_path, ["table_name", BUCKET_COLUMN])

    if job.interval:
        missing_header_logs = stored.filter(
            (col("table_name") == QUARANTINE) & (col("rejected.reason") == NO_HEADER)
        )
        candidate_blocks = missing_header_logs.select("block_number").union(
            dataset.follow("block_headers").select("block_number")
        )
        job.on_changes(candidate_blocks, retry_quarantined_logs, "append")
    return stored
