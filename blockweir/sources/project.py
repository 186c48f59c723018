"""Load a catalog from manually maintained project files: a TOML manifest and each contract's standard ABI JSON.

::

    [[contracts]]
    alias = "token"
    address = "0x00000000000000000000000000000000000000aa"
    start_block = 1000
    abi = "interfaces/token.json"  # relative to the manifest
    events = ["Transfer"]          # the allowlist; omit to include every event
"""

import json
import tomllib
from pathlib import Path
from typing import Any

from blockweir.errors import ConfigurationError
from blockweir.sources.catalog import Catalog, Contract, Event, Parameter
from blockweir.sources.signatures import compute_event_topic


def load_project(manifest_path: Path) -> Catalog:
    """Load a catalog from a manifest and the ABI files it references."""
    try:
        entries = tomllib.loads(manifest_path.read_text())["contracts"]
        return Catalog(
            tuple(_load_contract(entry, manifest_path.parent) for entry in entries)
        )
    except KeyError as error:
        raise ConfigurationError(
            f"{manifest_path} or one of its ABI files lacks the key {error}"
        ) from error
    except (OSError, ValueError) as error:
        raise ConfigurationError(
            f"{manifest_path} cannot be loaded: {error}"
        ) from error


def diff_catalogs(before: Catalog, after: Catalog) -> list[str]:
    """Return a line diff of two catalogs, such as the stored catalog and the project after a contract upgrade."""
    old = _describe_catalog(before)
    new = _describe_catalog(after)
    return [
        *(f"- {line}" for line in sorted(old - new)),
        *(f"+ {line}" for line in sorted(new - old)),
    ]


def _load_contract(entry: dict[str, Any], folder: Path) -> Contract:
    alias = entry["alias"]
    abi = json.loads((folder / entry["abi"]).read_text())
    # Skip anonymous events: they have no signature topic to match logs against.
    declared = [
        _parse_event(alias, item)
        for item in abi
        if item["type"] == "event" and not item.get("anonymous")
    ]
    allowlist = entry.get("events", [event.name for event in declared])
    return Contract(
        alias,
        entry["address"].lower(),
        entry.get("start_block", 0),
        tuple(declared),
        tuple(allowlist),
    )


def _parse_event(alias: str, event_abi: dict[str, Any]) -> Event:
    parameters = tuple(
        Parameter(p["name"], _canonical_type(p), p["indexed"])
        for p in event_abi["inputs"]
    )
    signature = f"{event_abi['name']}({','.join(parameter.abi_type for parameter in parameters)})"
    return Event(alias, event_abi["name"], compute_event_topic(signature), parameters)


def _canonical_type(parameter: dict[str, Any]) -> str:
    """Return the canonical ABI type used in signatures, with tuples expanded into their component types."""
    component_types = ",".join(map(_canonical_type, parameter.get("components", [])))
    return parameter["type"].replace("tuple", f"({component_types})")


def _describe_catalog(catalog: Catalog) -> set[str]:
    lines = {
        f"{c.alias} is {c.address} from block {c.start_block}"
        for c in catalog.contracts
    }
    for contract in catalog.contracts:
        for event in contract.declared:
            inputs = ", ".join(
                f"{p.abi_type}{' indexed' * p.is_indexed} {p.name}"
                for p in event.parameters
            )
            verb = "keeps" if event.name in contract.allowlist else "declares"
            lines.add(f"{contract.alias} {verb} {event.name}({inputs})")
    return lines
