"""Storage for listed logs. Each log is written to its allowlisted event's table or to the quarantine.

These tables are partitions of a single Parquet table, so a load decodes and writes each log once and commits to all
of them atomically. Batch jobs write to ``events``. The ingest stream writes to a separate file sink with the same
layout, ``streamed_events``. Reads union the two and deduplicate logs present in both.
"""

from collections.abc import Collection, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from blockweir.functions.events import LOG_KEY
from blockweir.ingest.decoding import (
    get_canonical_headers,
    validate_against_headers,
    classify_logs,
)
from blockweir.ingest.load_report import LoadReport, load_metrics
from blockweir.ingest.quarantine import (
    NO_HEADER,
    QUARANTINE,
    to_storage_rows,
    get_unreleased_logs,
    add_release_records,
)
from blockweir.operators.combine import union_all
from blockweir.session import rebind_to_session, clone_session
from blockweir.sources.blocks import (
    ALL_BLOCKS,
    BUCKET_COLUMN,
    BUCKET_BLOCKS,
    NO_BLOCKS,
    BlockRange,
    find_block_clusters,
    block_span,
    in_blocks,
    in_buckets,
    get_bounding_range,
)
from blockweir.sources.catalog import (
    Catalog,
    Contract,
    Event,
    collect_config_rows,
    diff_events,
)
from blockweir.sources.event_tables import (
    pack_values,
    stored_event_table,
    stored_schema,
)
from blockweir.sources.feed import Feed
from blockweir.sources.inputs import literal_table
from blockweir.sources.schemas import LONG, TEXT, event_table_name, struct
from blockweir.sources.scratch import materialized, scratch_folder
from blockweir.sources.stored import BlockTable, SnapshotTable, is_file_sink

_ADDITIONS_SCHEMA = struct(contract_alias=TEXT, event_name=TEXT)
_INTERFACES_SCHEMA = struct(
    contract_alias=TEXT, version=LONG, start_block=LONG, end_block=LONG, contract=TEXT
)


class EventStore:
    """Manages the tables under ``folder``, applying any persisted upgrades and allowlist additions to the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        bucket_blocks: int = BUCKET_BLOCKS,
    ):
        self.spark = spark
        self.folder = folder
        self.catalog = catalog
        self.bucket_blocks = bucket_blocks
        self.sink_path = f"{folder}/streamed_events"
        self._interfaces = SnapshotTable(
            spark, f"{folder}/interfaces", _INTERFACES_SCHEMA
        )
        if self._interfaces.version():
            interface_rows = sorted(collect_config_rows(self._interfaces.read()))
            self.catalog = catalog.with_versions(
                [Contract.from_json(row.contract) for row in interface_rows]
            )
        self._additions = SnapshotTable(
            spark, f"{folder}/allowlist_additions", _ADDITIONS_SCHEMA
        )
        self.catalog = self._with_additions(self.catalog)

    def exists(self) -> bool:
        """Return whether any batch or streaming job has written to this store."""
        return self._loaded().version() > 0 or is_file_sink(self.spark, self.sink_path)

    def table(self, table_name: str, blocks: BlockRange = ALL_BLOCKS) -> DataFrame:
        """Read one event's typed table. It has the full schema even if the event was never emitted."""
        return stored_event_table(
            self._each_once([table_name], blocks), self.catalog.event(table_name)
        )

    def events(
        self,
        table_names: Collection[str] | None = None,
        blocks: BlockRange = ALL_BLOCKS,
    ) -> DataFrame:
        """Read the given event tables (all by default) in the common schema returned by ``decode_events``."""
        catalog = (
            self.catalog if table_names is None else self.catalog.only(table_names)
        )
        return pack_values(self._each_once(catalog.table_names, blocks), catalog)

    def quarantine(self, *ranges: BlockRange) -> DataFrame:
        """Read quarantined logs with their current ``reason``, optionally filtered to the given block ranges."""
        return get_unreleased_logs(union_all(self._written([QUARANTINE], *ranges)))

    def answered_logs(self, headers: DataFrame, around: DataFrame) -> DataFrame:
        """Join logs awaiting a header near the blocks in ``around`` to their hash and timestamp in ``headers``."""
        ranges = find_block_clusters(around, self.bucket_blocks)
        is_pending = (col("reason") == NO_HEADER) & col("table_name").isin(
            self.catalog.table_names
        )
        pending_logs = (
            self.quarantine(*ranges)
            .filter(is_pending)
            .withColumn("reason", lit(None).cast(TEXT))
        )
        return pending_logs.join(
            get_canonical_headers(headers.filter(in_blocks(*ranges))), "block_number"
        )

    def backfill(
        self, logs: DataFrame, headers: DataFrame, blocks: BlockRange = ALL_BLOCKS
    ) -> LoadReport:
        """Overwrite the batch data for ``blocks`` from ``logs``, leaving other blocks unchanged."""
        table, observation = self._loaded(), Observation()
        df = to_storage_rows(
            classify_logs(Feed(logs, headers, self.catalog).within(blocks)),
            self.catalog,
        )
        # Use a cloned session: observing metrics makes a session unserializable, which breaks Spark ML models.
        df = rebind_to_session(table.clustered(df), clone_session(self.spark))
        table.replace(df.observe(observation, *load_metrics(self.catalog)), blocks)
        return LoadReport.of(observation.get)

    def add_new(
        self,
        logs: DataFrame,
        headers: DataFrame,
        table_names: Collection[str] | None = None,
    ) -> None:
        """Append logs that are not yet stored, for the given event tables (all by default). Replays are idempotent."""
        # Existing keys are read only around the incoming blocks, so replaying one very old log stays cheap.
        ranges = find_block_clusters(logs, self.bucket_blocks)
        table_names = self.catalog.table_names if table_names is None else table_names
        self._append_new(
            classify_logs(
                Feed(logs, headers, self.catalog).only(table_names).within(*ranges)
            ),
            table_names,
            ranges,
        )

    def retry_quarantine(self, headers: DataFrame) -> None:
        """Revalidate logs quarantined for a missing header. Accepted logs are stored and released in a single write."""
        with scratch_folder(self.spark, "retry") as temp_dir:
            matched_logs = materialized(
                self.answered_logs(headers, around=headers), f"{temp_dir}/logs"
            )
            if (ranges := find_block_clusters(matched_logs, self.bucket_blocks)) != [
                NO_BLOCKS
            ]:
                classified_logs = add_release_records(
                    validate_against_headers(matched_logs), has_waited=lit(True)
                )
                self._append_new(classified_logs, self.catalog.table_names, ranges)

    def upgrade(
        self,
        contract_alias: str,
        declared_events: Iterable[Event],
        allowlist: Iterable[str],
        block: int,
    ) -> dict[str, str]:
        """Register a new contract interface effective from ``block`` and return the resulting change to each table.

        Both versions are persisted, so earlier blocks are always decoded as before. Existing rows are unchanged,
        and the tables of removed events remain readable. Applying the same upgrade again is a no-op.
        """
        catalog = self.catalog.upgraded(
            contract_alias, declared_events, allowlist, block
        )
        versions = catalog.versions(contract_alias)
        if catalog != self.catalog:
            rows = [
                (contract_alias, n, v.start_block, v.end_block, v.to_json())
                for n, v in enumerate(versions)
            ]
            other_contracts = self._interfaces.read().filter(
                col("contract_alias") != contract_alias
            )
            self._interfaces.replace(
                other_contracts.unionByName(
                    literal_table(self.spark, rows, _INTERFACES_SCHEMA)
                )
            )
            self.catalog = self._with_additions(catalog)
        return next(
            diff_events(old, new)
            for old, new in pairwise(versions)
            if new.start_block == block
        )

    def extend_allowlist(
        self, logs: DataFrame, headers: DataFrame, contract_alias: str, event_name: str
    ) -> DataFrame:
        """Add a declared event to the allowlist, then backfill and return its table. Other tables are unchanged."""
        table_name = event_table_name(contract_alias, event_name)
        self.catalog = self.catalog.allowing(contract_alias, event_name)
        self.add_new(logs, headers, [table_name])
        addition = literal_table(
            self.spark, [(contract_alias, event_name)], _ADDITIONS_SCHEMA
        )
        self._additions.replace(self._additions.read().unionByName(addition).distinct())
        return self.table(table_name)

    def _with_additions(self, catalog: Catalog) -> Catalog:
        if self._additions.version():
            for contract_alias, event_name in collect_config_rows(
                self._additions.read()
            ):
                catalog = catalog.allowing(contract_alias, event_name)
        return catalog

    def _loaded(self) -> BlockTable:
        schema = stored_schema(self.catalog)
        return BlockTable(
            self.spark,
            f"{self.folder}/events",
            schema,
            self.bucket_blocks,
            split_by=["table_name"],
        )

    def _written(
        self, table_names: Collection[str], *ranges: BlockRange
    ) -> list[DataFrame]:
        """Read the given partitions from the batch table and, if it exists, the streaming sink."""
        dfs = [self._loaded().read(*ranges)]
        if is_file_sink(self.spark, self.sink_path):
            sink_df = self.spark.read.schema(
                stored_schema(self.catalog).add(BUCKET_COLUMN, LONG)
            ).parquet(self.sink_path)
            dfs.append(
                sink_df.filter(
                    in_buckets(self.bucket_blocks, *ranges or [ALL_BLOCKS])
                ).drop(BUCKET_COLUMN)
            )
        return [df.filter(col("table_name").isin(list(table_names))) for df in dfs]

    def _each_once(self, table_names: Collection[str], blocks: BlockRange) -> DataFrame:
        """Union the batch table and the streaming sink, deduplicating only where their block ranges overlap."""
        dfs = self._written(table_names, blocks)
        if len(dfs) == 1 or not self._loaded().version():
            return dfs[-1]
        (batch_df, sink_df), spans = dfs, [block_span(df) for df in dfs]
        in_overlap = in_blocks(
            BlockRange(
                max(span.first for span in spans), min(span.last for span in spans)
            )
        )
        sink_only_df = sink_df.filter(in_overlap).join(
            batch_df.filter(in_overlap), [*LOG_KEY, "table_name"], "left_anti"
        )
        return batch_df.unionByName(sink_only_df).unionByName(
            sink_df.filter(~in_overlap)
        )

    def _append_new(
        self,
        classified_logs: DataFrame,
        table_names: Collection[str],
        ranges: list[BlockRange],
    ) -> None:
        classification = coalesce("rejected.reason", "table_name")
        existing_keys = union_all(
            self._written([*table_names, QUARANTINE], *ranges)
        ).select(*LOG_KEY, classification.alias("_verdict"))
        df = to_storage_rows(classified_logs, self.catalog).withColumn(
            "_verdict", classification
        )
        table = self._loaded()
        table.append(
            table.clustered(
                df.join(existing_keys, existing_keys.columns, "left_anti").drop(
                    "_verdict"
                )
            ),
            get_bounding_range(ranges),
        )
