"""Builder for small test chain datasets. All addresses, hashes and amounts are synthetic."""

from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from blockweir.sources.catalog import COLUMN_NAMES
from blockweir.sources.dataset import Dataset
from blockweir.sources.schemas import HISTORY_TABLES, SCHEMAS, snake_case
from tests.support.sessions import sample_folder

UNIT = 10**18
GENESIS_TIME = 1_700_000_000


def address(number: int) -> str:
    return f"0x{number:040x}"


def word(number: int) -> str:
    return f"0x{number:064x}"


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file using the declared schema for ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


class Chain:
    """Test data builder for events from the sample contracts, with each start block set to 0.

    Event parameters are passed by column name. Addresses and hashes are given as small integers, and
    omitted parameters default to zero (empty for ``bytes``).
    """

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._folders = (folder / f"data-{number}" for number in count())
        self._seq = count()
        self._logs_in_block = Counter()
        self.tables: dict[str, list[dict]] = {table_name: [] for table_name in SCHEMAS}
        for table_name in ("contract_manifest", "abi_events"):
            self.tables[table_name] = pq.read_table(
                sample_folder("sf0.001") / f"{table_name}.parquet"
            ).to_pylist()
        for contract in self.tables["contract_manifest"]:
            contract["start_block"] = 0

    def contract(self, alias: str) -> dict:
        return next(
            row
            for row in self.tables["contract_manifest"]
            if row["contract_alias"] == alias
        )

    def sealed(
        self,
        event: str,
        block: int = 1,
        *,
        tx: int | None = None,
        time: int | None = None,
        **values,
    ) -> dict:
        """Append an event to its history table and return the row."""
        table = next(table for table in HISTORY_TABLES if event in table.events)
        row = {
            "seq": next(self._seq),
            "event_name": event,
            **self._envelope(event, block, tx),
        }
        row["block_timestamp"] = GENESIS_TIME + (block if time is None else time)
        row |= {
            name: _to_stored_value(abi_type, value)
            for name, abi_type, _, value in self._parameters(event, values)
        }
        self.tables[table.name].append(row)
        return row

    def logged(
        self,
        event: str,
        block: int = 1,
        *,
        tx: int | None = None,
        header: bool = True,
        **values,
    ) -> dict:
        """Append an event as an ABI-encoded raw log and return the row so tests can corrupt it."""
        parameters = self._parameters(event, values)
        non_indexed_params = [
            (abi_type, value)
            for _, abi_type, is_indexed, value in parameters
            if not is_indexed
        ]
        head, tail = "", ""
        for abi_type, value in non_indexed_params:
            if abi_type in ("bytes", "string"):
                head += f"{32 * len(non_indexed_params) + len(tail) // 2:064x}"
                tail += f"{len(value):064x}{value.hex()}{'00' * (-len(value) % 32)}"
            else:
                head += f"{value:064x}"
        topics = [word(value) for _, _, is_indexed, value in parameters if is_indexed]
        row = self._envelope(event, block, tx) | {
            "topics": [self._declaration(event)["topic0"], *topics],
            "data": f"0x{head}{tail}",
            "fetched_at": datetime.fromtimestamp(GENESIS_TIME + block + 5, UTC),
        }
        self.tables["raw_logs"].append(row)
        if header:
            self.header(block)
        return row

    def header(self, block: int) -> None:
        row = {
            "block_number": block,
            "block_hash": _hash_of("block", block),
            "block_timestamp": GENESIS_TIME + block,
        }
        self.tables["block_headers"].append(row)

    def peer(self, entity_id: str, entity_type: str, block: int, **columns) -> None:
        fetched_at = datetime.fromtimestamp(GENESIS_TIME, UTC)
        row = {
            "entity_id": entity_id,
            "entity_type": entity_type,
            "block_number": block,
            "fetched_at": fetched_at,
        }
        self.tables["peer_entities"].append(row | columns)

    def dataset(self) -> Dataset:
        """Write a snapshot of the tables to a new folder and return it as a ``Dataset``."""
        folder = next(self._folders)
        for table_name, rows in self.tables.items():
            write_table(folder / f"{table_name}.parquet", table_name, rows)
        return Dataset(self._spark, str(folder))

    def _declaration(self, event: str) -> dict:
        return next(
            row for row in self.tables["abi_events"] if row["event_name"] == event
        )

    def _envelope(self, event: str, block: int, tx: int | None) -> dict:
        log_index = self._logs_in_block[block]
        self._logs_in_block[block] += 1
        return {
            "block_number": block,
            "block_hash": _hash_of("block", block),
            "tx_hash": _hash_of("tx", block, log_index) if tx is None else word(tx),
            "log_index": log_index,
            "address": self.contract(self._declaration(event)["contract_alias"])[
                "address"
            ],
        }

    def _parameters(self, event: str, values: dict) -> list[tuple]:
        parameters = []
        for param in self._declaration(event)["inputs"]:
            name = COLUMN_NAMES.get(
                param["param_name"], snake_case(param["param_name"])
            )
            abi_type = param["abi_type"]
            parameters.append(
                (
                    name,
                    abi_type,
                    param["is_indexed"],
                    values.pop(name, b"" if abi_type == "bytes" else 0),
                )
            )
        if values:
            raise TypeError(f"{event} has no {sorted(values)}")
        return parameters


def _hash_of(*parts) -> str:
    return "0x" + sha256(repr(parts).encode()).hexdigest()


def _to_stored_value(abi_type: str, value):
    if value is None or abi_type == "uint8":
        return value
    if abi_type == "bytes":
        return "0x" + value.hex()
    if abi_type == "bool":
        return "true" if value else "false"
    return {"address": address, "bytes32": word, "uint256": str}[abi_type](value)
