"""The catalog of tracked contracts, their declared events and their event allowlists."""

import json
import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from blockweir.errors import ConfigurationError, RefusedRequestError
from blockweir.functions.abi_types import abi_type
from blockweir.session import run_concurrently
from blockweir.sources.blocks import BUCKET_COLUMN, MAX_BLOCK_NUMBER
from blockweir.sources.inputs import literal_table, read_input
from blockweir.sources.schemas import ENVELOPE, SCHEMAS, event_table_name, snake_case

# The catalog is hand-written configuration. Enforcing a size limit makes it safe to broadcast.
MAX_CATALOG_ROWS = 100_000

# Column name overrides. All other parameters use their name in snake case.
COLUMN_NAMES = {
    "subgraphDeploymentId": "deployment_id",
    "subgraphDeploymentID": "deployment_id",
    "newTokens": "tokens",
    "tokensThawing": "tokens",
    "value": "tokens",
    "disputeId1": "dispute_id",
    "disputeId2": "linked_dispute_id",
    "blockNumber": "disputed_block",
    "from": "from_address",
    "to": "to_address",
}

# Names of the non-parameter columns in stored rows.
_RESERVED_NAMES = frozenset(
    [*ENVELOPE, "rejected", "table_name", BUCKET_COLUMN, "part"]
)
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class Parameter:
    """An input parameter of an ABI event."""

    name: str
    abi_type: str
    is_indexed: bool


@dataclass(frozen=True)
class Event:
    """An event declared by a contract. If an upgrade changes its parameters, it gets a new table from that block on."""

    contract_alias: str
    name: str
    topic0: str
    parameters: tuple[Parameter, ...]
    changed_at: int | None = None

    @property
    def table_name(self) -> str:
        name = event_table_name(self.contract_alias, self.name)
        return name if self.changed_at is None else f"{name}_from_{self.changed_at}"

    @property
    def declaration(self) -> tuple:
        """The event as a row of ``abi_events``."""
        return (
            self.contract_alias,
            self.name,
            self.topic0,
            [astuple(parameter) for parameter in self.parameters],
        )

    @property
    def columns(self) -> list[str]:
        """A unique column name per parameter. Invalid, reserved or duplicate names become ``param_<index>``."""
        names: list[str] = []
        for index, parameter in enumerate(self.parameters):
            name = COLUMN_NAMES.get(parameter.name) or snake_case(
                parameter.name
            ).lstrip("_")
            is_valid = (
                _IDENTIFIER.fullmatch(name)
                and name not in _RESERVED_NAMES
                and name not in names
            )
            names.append(name if is_valid else f"param_{index}")
        return names


@dataclass(frozen=True)
class Contract:
    """A tracked contract address, with its ABI and event allowlist for a range of blocks."""

    alias: str
    address: str
    start_block: int
    declared: tuple[Event, ...]
    allowlist: tuple[str, ...]
    end_block: int = MAX_BLOCK_NUMBER

    @classmethod
    def from_json(cls, text: str) -> "Contract":
        """Deserialize a contract from the output of ``to_json``."""
        fields = json.loads(text)
        declared = tuple(
            Event(
                **event
                | {
                    "parameters": tuple(
                        Parameter(**parameter) for parameter in event["parameters"]
                    )
                }
            )
            for event in fields["declared"]
        )
        return cls(
            **fields | {"declared": declared, "allowlist": tuple(fields["allowlist"])}
        )

    def to_json(self) -> str:
        """Serialize the contract to JSON so that a store can persist it."""
        return json.dumps(asdict(self))

    @property
    def listed(self) -> list[Event]:
        return [event for event in self.declared if event.name in self.allowlist]


@dataclass(frozen=True)
class Catalog:
    """All tracked contracts, one entry per version. Rejects contracts whose allowlisted events cannot be decoded."""

    contracts: tuple[Contract, ...]

    def __post_init__(self) -> None:
        if (
            sum(len(contract.declared) for contract in self.contracts)
            > MAX_CATALOG_ROWS
        ):
            raise ConfigurationError(
                f"a catalog holds at most {MAX_CATALOG_ROWS} events"
            )
        for contract in self.contracts:
            undeclared = set(contract.allowlist) - {
                event.name for event in contract.declared
            }
            if undeclared:
                raise ConfigurationError(
                    f"{contract.alias} does not declare {sorted(undeclared)}"
                )
        table_name_counts = Counter(event.table_name for event in self.listed)
        for event in self.listed:
            if table_name_counts[event.table_name] > 1 or not _IDENTIFIER.fullmatch(
                event.table_name
            ):
                raise ConfigurationError(
                    f"{event.table_name!r} is not a unique, plain table name"
                )
            for parameter in event.parameters:
                try:
                    abi_type(parameter.abi_type)
                except ConfigurationError as error:
                    raise ConfigurationError(
                        f"{event.table_name} cannot be decoded: {error}"
                    ) from error

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Load the catalog from the ``contract_manifest`` and ``abi_events`` tables in ``folder``."""

        def read_rows(name: str) -> list[Row]:
            return collect_config_rows(read_input(spark, folder, name))

        manifest_rows, abi_rows = run_concurrently(
            spark, read_rows, ["contract_manifest", "abi_events"]
        )
        events_by_alias: dict[str, list[Event]] = {}
        for row in abi_rows:
            parameters = tuple(
                Parameter(p.param_name or "", p.abi_type, bool(p.is_indexed))
                for p in row.inputs
            )
            event = Event(
                row.contract_alias, row.event_name, row.topic0.lower(), parameters
            )
            events_by_alias.setdefault(row.contract_alias, []).append(event)
        contracts = [
            Contract(
                alias,
                address.lower(),
                start_block,
                tuple(events_by_alias.get(alias, ())),
                tuple(allowlist),
            )
            for alias, address, start_block, allowlist in manifest_rows
        ]
        return cls(tuple(contracts))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the two tables that ``read`` loads. Fails if either already exists."""
        if len({contract.alias for contract in self.contracts}) < len(self.contracts):
            raise ConfigurationError(
                "the catalog tables hold one version of each contract; a store records upgrades"
            )
        manifest_rows = [
            (c.alias, c.address, c.start_block, c.allowlist) for c in self.contracts
        ]
        abi_rows = [
            event.declaration
            for contract in self.contracts
            for event in contract.declared
        ]
        for name, rows in (
            ("contract_manifest", manifest_rows),
            ("abi_events", abi_rows),
        ):
            literal_table(spark, rows, SCHEMAS[name]).write.parquet(
                f"{folder}/{name}.parquet"
            )

    @property
    def listed(self) -> list[Event]:
        """The allowlisted events, deduplicated across contract versions."""
        return list(
            dict.fromkeys(
                event for contract in self.contracts for event in contract.listed
            )
        )

    @property
    def table_names(self) -> list[str]:
        """The table names of the allowlisted events."""
        return [event.table_name for event in self.listed]

    def versions(self, contract_alias: str) -> list[Contract]:
        """Return all versions of a contract, oldest first."""
        versions = [
            contract for contract in self.contracts if contract.alias == contract_alias
        ]
        if not versions:
            raise ConfigurationError(f"no contract has the alias {contract_alias!r}")
        return sorted(
            versions, key=lambda version: (version.start_block, version.end_block)
        )

    def event(self, table_name: str) -> Event:
        """Return the allowlisted event stored in ``table_name``."""
        for event in self.listed:
            if event.table_name == table_name:
                return event
        raise RefusedRequestError(f"there is no event table {table_name!r}")

    def only(self, table_names: Collection[str]) -> "Catalog":
        """Return a copy with the allowlists restricted to the given event tables."""
        return Catalog(
            tuple(
                replace(
                    contract,
                    allowlist=tuple(
                        e.name for e in contract.listed if e.table_name in table_names
                    ),
                )
                for contract in self.contracts
            )
        )

    def allowing(self, contract_alias: str, event_name: str) -> "Catalog":
        """Return a copy with ``event_name`` allowlisted in every version of the contract that declares it."""
        declaring_versions = [
            v
            for v in self.versions(contract_alias)
            if event_name in {e.name for e in v.declared}
        ]
        if not declaring_versions:
            raise ConfigurationError(f"{contract_alias} does not declare {event_name}")
        return Catalog(
            tuple(
                (
                    replace(contract, allowlist=(*contract.allowlist, event_name))
                    if contract in declaring_versions
                    and event_name not in contract.allowlist
                    else contract
                )
                for contract in self.contracts
            )
        )

    def with_versions(self, versions: Collection[Contract]) -> "Catalog":
        """Return a copy with ``versions`` replacing any existing entries for the same aliases."""
        aliases = {version.alias for version in versions}
        return Catalog(
            (
                *(
                    contract
                    for contract in self.contracts
                    if contract.alias not in aliases
                ),
                *versions,
            )
        )

    def upgraded(
        self,
        contract_alias: str,
        declared: Iterable[Event],
        allowlist: Iterable[str],
        start_block: int,
    ) -> "Catalog":
        """Return the catalog with a new ABI effective from ``start_block``. Reapplying an upgrade is a no-op."""
        versions = self.versions(contract_alias)
        known_events = [event for version in versions for event in version.declared]

        def resolve_event_version(event: Event) -> Event:
            same_name_events = [
                existing for existing in known_events if existing.name == event.name
            ]
            identical_events = (
                existing
                for existing in same_name_events
                if existing.declaration == event.declaration
            )
            return next(
                identical_events,
                replace(event, changed_at=start_block if same_name_events else None),
            )

        *older_versions, current = versions
        declared = tuple(map(resolve_event_version, declared))
        new_version = replace(
            current,
            start_block=start_block,
            declared=declared,
            allowlist=tuple(allowlist),
        )
        if any(
            v.start_block == start_block
            and set(v.declared) == set(new_version.declared)
            for v in versions[1:]
        ):
            return self
        if (
            start_block < current.start_block
            or older_versions
            and start_block == current.start_block
        ):
            raise ConfigurationError(
                f"{contract_alias} already has an interface from block {current.start_block} on"
            )
        return self.with_versions(
            [*older_versions, replace(current, end_block=start_block - 1), new_version]
        )


def diff_events(old: Contract, new: Contract) -> dict[str, str]:
    """Map each allowlisted event's table name to ``kept``, ``added``, ``removed`` or ``changed`` (new parameters)."""
    changes = {event.table_name: "removed" for event in old.listed}
    for event in new.listed:
        was_allowlisted = event.name in old.allowlist
        changes[event.table_name] = (
            "kept" if event in old.listed else "changed" if was_allowlisted else "added"
        )
    return changes


def collect_config_rows(df: DataFrame) -> list[Row]:
    """Collect a manifest or ABI table to the driver, raising if it exceeds ``MAX_CATALOG_ROWS``."""
    rows = df.take(MAX_CATALOG_ROWS + 1)
    if len(rows) > MAX_CATALOG_ROWS:
        raise ConfigurationError(
            f"a catalog table holds at most {MAX_CATALOG_ROWS} rows"
        )
    return rows
