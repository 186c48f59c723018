"""Synthetic test project with a single token contract."""

import json
from pathlib import Path

from tests.support.chain import address


def write_project(folder: Path, events_line: str) -> Path:
    """Write an ABI file and a manifest ending with ``events_line``, and return the manifest path."""
    transfer = [
        ("from", "address", True),
        ("to", "address", True),
        ("value", "uint256", False),
    ]
    batch = {
        "name": "legs",
        "type": "tuple[]",
        "indexed": False,
        "components": [{"type": "address"}, {"type": "bool"}],
    }
    abi = [
        {"type": "function", "name": "mint", "inputs": []},
        {"type": "event", "name": "Batch", "inputs": [batch]},
        {
            "type": "event",
            "name": "Priced",
            "inputs": [{"name": "rate", "type": "fixed128x18", "indexed": False}],
        },
        {
            "type": "event",
            "name": "Transfer",
            "inputs": [dict(zip(("name", "type", "indexed"), p)) for p in transfer],
        },
    ]
    (folder / "token.json").write_text(json.dumps(abi))
    manifest = folder / "contracts.toml"
    lines = [
        "[[contracts]]",
        'alias = "token"',
        f'address = "{address(10).upper()}"',
        'abi = "token.json"',
        events_line,
    ]
    manifest.write_text("\n".join(lines))
    return manifest
