"""Explicit schemas for all input tables. Schemas are never inferred from data."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def struct(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``POIPresented`` to ``poi_presented``."""
    return _WORD_BOUNDARY.sub("_", name).lower()


def event_table_name(contract_alias: str, event_name: str) -> str:
    """Return the table name used to store and query an event, e.g. ``escrow__cancel_thaw``."""
    return f"{contract_alias}__{snake_case(event_name)}"


# Metadata columns that identify where and when an event was emitted.
ENVELOPE = {
    "block_number": LONG,
    "block_hash": TEXT,
    "block_timestamp": LONG,
    "tx_hash": TEXT,
    "log_index": LONG,
    "address": TEXT,
}


@dataclass(frozen=True, eq=False)
class HistoryTable:
    """Table definition for a family of sealed events, with a column for each of their parameters."""

    name: str
    contract_alias: str
    parameters: Mapping[str, str]  # column name -> ABI type
    events: Mapping[str, tuple[str, ...]]  # event name -> columns it populates
    main_amount: str = "tokens"
    searched_by: tuple[str, ...] = ()  # columns used for point lookups

    @property
    def schema(self) -> StructType:
        columns = {
            name: IntegerType() if abi_type == "uint8" else TEXT
            for name, abi_type in self.parameters.items()
        }
        return struct(seq=LONG, **ENVELOPE, event_name=TEXT, **columns)

    @property
    def uint256_columns(self) -> list[str]:
        return [
            name for name, abi_type in self.parameters.items() if abi_type == "uint256"
        ]

    @property
    def event_tables(self) -> dict[str, str]:
        """Mapping from event table name to event name."""
        return {
            event_table_name(self.contract_alias, event): event for event in self.events
        }


_ALLOCATION_COLUMNS = ("indexer", "allocation_id", "deployment_id")
_DISPUTE_COLUMNS = ("dispute_id", "indexer", "fisherman")
_ESCROW_ACCOUNT_COLUMNS = ("payer", "collector", "receiver")

ALLOCATIONS = HistoryTable(
    "allocation_events",
    "subgraph_service",
    parameters={
        "indexer": "address",
        "allocation_id": "address",
        "deployment_id": "bytes32",
        "tokens": "uint256",
        "old_tokens": "uint256",
        "current_epoch": "uint256",
        "force_closed": "bool",
    },
    events={
        "AllocationCreated": (*_ALLOCATION_COLUMNS, "tokens", "current_epoch"),
        "AllocationResized": (*_ALLOCATION_COLUMNS, "tokens", "old_tokens"),
        "AllocationClosed": (*_ALLOCATION_COLUMNS, "tokens", "force_closed"),
    },
)

_REWARD_PARAMETERS = {
    "indexer": "address",
    "allocation_id": "address",
    "deployment_id": "bytes32",
    "tokens_rewards": "uint256",
    "tokens_indexer_rewards": "uint256",
    "tokens_delegation_rewards": "uint256",
    "poi": "bytes32",
    "poi_metadata": "bytes",
    "current_epoch": "uint256",
}
REWARDS = HistoryTable(
    "reward_events",
    "subgraph_service",
    parameters=_REWARD_PARAMETERS,
    events={"IndexingRewardsCollected": tuple(_REWARD_PARAMETERS)},
    main_amount="tokens_rewards",
)

_FEE_PARAMETERS = {
    "service_provider": "address",
    "payer": "address",
    "allocation_id": "address",
    "deployment_id": "bytes32",
    "tokens_collected": "uint256",
    "tokens_curators": "uint256",
}
FEES = HistoryTable(
    "fee_events",
    "subgraph_service",
    parameters=_FEE_PARAMETERS,
    events={"QueryFeesCollected": tuple(_FEE_PARAMETERS)},
    main_amount="tokens_collected",
)

CURATION = HistoryTable(
    "curation_events",
    "curation",
    parameters={
        "curator": "address",
        "deployment_id": "bytes32",
        "tokens": "uint256",
        "signal": "uint256",
        "curation_tax": "uint256",
    },
    events={
        "Signalled": ("curator", "deployment_id", "tokens", "signal", "curation_tax"),
        "Burned": ("curator", "deployment_id", "tokens", "signal"),
    },
)

DISPUTES = HistoryTable(
    "dispute_events",
    "disputes",
    parameters={
        "dispute_id": "bytes32",
        "linked_dispute_id": "bytes32",
        "indexer": "address",
        "fisherman": "address",
        "tokens": "uint256",
        "allocation_id": "address",
        "poi": "bytes32",
        "disputed_block": "uint256",
        "deployment_id": "bytes32",
        "attestation": "bytes",
        "stake_snapshot": "uint256",
        "cancellable_at": "uint256",
        "tokens_slash": "uint256",
        "tokens_rewards": "uint256",
    },
    events={
        "IndexingDisputeCreated": (
            *_DISPUTE_COLUMNS,
            "tokens",
            "allocation_id",
            "poi",
            "disputed_block",
            "stake_snapshot",
            "cancellable_at",
        ),
        "QueryDisputeCreated": (
            *_DISPUTE_COLUMNS,
            "tokens",
            "deployment_id",
            "attestation",
            "stake_snapshot",
            "cancellable_at",
        ),
        "LegacyDisputeCreated": (
            *_DISPUTE_COLUMNS,
            "allocation_id",
            "tokens_slash",
            "tokens_rewards",
        ),
        "DisputeAccepted": (*_DISPUTE_COLUMNS, "tokens"),
        "DisputeRejected": (*_DISPUTE_COLUMNS, "tokens"),
        "DisputeDrawn": (*_DISPUTE_COLUMNS, "tokens"),
        "DisputeCancelled": (*_DISPUTE_COLUMNS, "tokens"),
        "DisputeLinked": ("dispute_id", "linked_dispute_id"),
    },
)

ESCROW = HistoryTable(
    "escrow_events",
    "escrow",
    parameters={
        "payer": "address",
        "collector": "address",
        "receiver": "address",
        "tokens": "uint256",
        "thaw_end_timestamp": "uint256",
        "payment_type": "uint8",
        "receiver_destination": "address",
    },
    events={
        "Deposit": (*_ESCROW_ACCOUNT_COLUMNS, "tokens"),
        "Thaw": (*_ESCROW_ACCOUNT_COLUMNS, "tokens", "thaw_end_timestamp"),
        "CancelThaw": (*_ESCROW_ACCOUNT_COLUMNS, "tokens", "thaw_end_timestamp"),
        "Withdraw": (*_ESCROW_ACCOUNT_COLUMNS, "tokens"),
        "EscrowCollected": (
            "payment_type",
            *_ESCROW_ACCOUNT_COLUMNS,
            "tokens",
            "receiver_destination",
        ),
    },
)

TRANSFERS = HistoryTable(
    "token_transfers",
    "token",
    parameters={
        "from_address": "address",
        "to_address": "address",
        "tokens": "uint256",
    },
    events={"Transfer": ("from_address", "to_address", "tokens")},
    searched_by=("from_address", "to_address"),
)

HISTORY_TABLES = (ALLOCATIONS, REWARDS, FEES, CURATION, DISPUTES, ESCROW, TRANSFERS)
HISTORY_OF_EVENT_TABLE = {
    name: table for table in HISTORY_TABLES for name in table.event_tables
}

SCHEMAS = {
    "contract_manifest": struct(
        contract_alias=TEXT, address=TEXT, start_block=LONG, event_names=ArrayType(TEXT)
    ),
    "abi_events": struct(
        contract_alias=TEXT,
        event_name=TEXT,
        topic0=TEXT,
        inputs=ArrayType(
            struct(param_name=TEXT, abi_type=TEXT, is_indexed=BooleanType())
        ),
    ),
    "raw_logs": struct(
        block_number=LONG,
        block_hash=TEXT,
        tx_hash=TEXT,
        log_index=LONG,
        address=TEXT,
        topics=ArrayType(TEXT),
        data=TEXT,
        fetched_at=TimestampType(),
    ),
    "block_headers": struct(block_number=LONG, block_hash=TEXT, block_timestamp=LONG),
    "header_receipts": struct(
        block_number=LONG,
        block_hash=TEXT,
        block_timestamp=LONG,
        received_at=TimestampType(),
    ),
    "signal_reviews": struct(
        review_id=LONG, deployment_id=TEXT, verdict=TEXT, reviewed_at=TimestampType()
    ),
    "peer_entities": struct(
        entity_id=TEXT,
        entity_type=TEXT,
        block_number=LONG,
        closed_block=LONG,
        created_epoch=LONG,
        tokens=TEXT,
        fetched_at=TimestampType(),
    ),
    **{table.name: table.schema for table in HISTORY_TABLES},
}
