"""Tests for decoding signed integers, arrays and tuples, using synthetic logs from a spec-compliant ABI encoder."""

import json
from random import Random

import pytest

from blockweir.errors import ConfigurationError
from blockweir.functions.abi_types import abi_type
from blockweir.ingest.decoding import decode_events, classify_logs
from blockweir.ingest.event_store import EventStore
from tests.support.chain import address, word
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import physical_plan

# A type is an ABI type name, a tuple of types, [element_type] for a dynamic array or [element_type, length] for a fixed one.
NESTED_TYPES = [
    ["int16", 2],
    ["uint256"],
    ("address", ("bool", "int256")),
    [("address", "bytes")],
    [["string"]],
    "uint16",
    [["int8"], 2],
    ("string", [("uint8", "bool"), 2], ["address"]),
]


def spelled(kind) -> str:
    if isinstance(kind, list):
        return f"{spelled(kind[0])}{kind[1:]}"
    return kind if isinstance(kind, str) else f"({','.join(map(spelled, kind))})"


def is_dynamic(kind) -> bool:
    return any(marker in spelled(kind) for marker in ("[]", "bytes", "string"))


def number(value: int) -> bytes:
    return (value % 2**256).to_bytes(32)


def generate_random_value(kind, rng: Random) -> tuple[bytes, str | list]:
    """Generate a random value of the given type and return its ABI encoding and expected decoded string or list."""
    if isinstance(kind, list):
        length = kind[1] if kind[1:] else rng.randrange(4)
        encoded, decoded = generate_random_value((kind[0],) * length, rng)
        return encoded if kind[1:] else number(length) + encoded, decoded
    if isinstance(kind, tuple):
        components = [
            (is_dynamic(component_type), *generate_random_value(component_type, rng))
            for component_type in kind
        ]
        head_size = sum(
            32 if dynamic else len(encoded) for dynamic, encoded, _ in components
        )
        head = tail = b""
        for dynamic, encoded, _ in components:
            head += number(head_size + len(tail)) if dynamic else encoded
            tail += encoded * dynamic
        return head + tail, [decoded for _, _, decoded in components]
    if kind in ("bytes", "string"):
        text = "".join(rng.choices('a,"\\[]é\n', k=rng.choice([0, 3, 40])))
        content = text.encode()
        decoded = text if kind == "string" else f"0x{content.hex()}"
        return number(len(content)) + content + bytes(-len(content) % 32), decoded
    bits = {"address": 160, "bool": 1}.get(kind) or int(kind.lstrip("uint"))
    value = rng.getrandbits(bits) - kind.startswith("int") * 2 ** (bits - 1)
    return number(value), {
        "address": address(value),
        "bool": json.dumps(value == 1),
    }.get(kind, str(value))


@pytest.fixture
def declare(chain):
    """Return a factory that limits the manifest to one event of the given types and returns a log emitter for it."""

    def declare_event(*type_names: str, indexed: int = 0):
        inputs = [
            {"param_name": f"p{n}", "abi_type": type_name, "is_indexed": n < indexed}
            for n, type_name in enumerate(type_names)
        ]
        event = {
            "contract_alias": "token",
            "event_name": "Odd",
            "topic0": word(1),
            "inputs": inputs,
        }
        chain.tables["abi_events"].append(event)
        chain.tables["contract_manifest"] = [
            chain.contract("token") | {"event_names": ["Odd"]}
        ]

        def emit_log(data: bytes, *topics: int) -> None:
            payload = {
                "topics": [word(topic % 2**256) for topic in (1, *topics)],
                "data": f"0x{data.hex().upper()}",
            }
            chain.logged("Transfer").update(payload)

        return emit_log

    return declare_event


def test_signed_integers_of_every_width_decode_exactly(chain, declare):
    magnitudes = [
        1,
        10**38,
        2**255 - 1,
        *(2**bits + delta for bits in range(1, 255, 3) for delta in (-1, 0, 1)),
    ]
    values = [0, -(2**255), *magnitudes, *(-magnitude for magnitude in magnitudes)]
    emit_log = declare("int256", "int256", indexed=1)
    for value in values:
        emit_log(number(value), value)
    decoded_rows = collect_sorted_rows(
        decode_events(chain.dataset().feed), "log_index", "values"
    )
    assert decoded_rows == [
        (index, [str(value)] * 2) for index, value in enumerate(values)
    ]


def test_arrays_and_tuples_round_trip_through_event_store(
    spark, chain, declare, tmp_path
):
    emit_log = declare("(uint8,uint8)", *map(spelled, NESTED_TYPES), indexed=1)
    cases = [
        generate_random_value(tuple(NESTED_TYPES), Random(seed)) for seed in range(60)
    ]
    for data, _ in cases:
        emit_log(data, 77)
    data = chain.dataset()
    store = EventStore(spark, str(tmp_path / "store"), data.catalog)
    assert store.backfill(data.logs, data.headers).stored == len(cases)
    stored_rows = collect_sorted_rows(
        store.table("token__odd"),
        "log_index",
        *(f"p{index}" for index in range(1 + len(NESTED_TYPES))),
    )
    for (_, topic, *values), (_, expected) in zip(stored_rows, cases, strict=True):
        assert topic == word(77)
        assert [
            value if isinstance(kind, str) else json.loads(value)
            for kind, value in zip(NESTED_TYPES, values)
        ] == expected
    assert "Python" not in physical_plan(decode_events(data.feed))


def test_invalid_offsets_and_lengths_in_nested_values_are_rejected(chain, declare):
    emit_log = declare("uint8[][]")
    valid_words = [32, 2, 64, 128, 1, 7, 0]
    out_of_bounds_cases = [
        [*valid_words[:i], value, *valid_words[i + 1 :]]
        for i in (0, 1, 2, 3, 4, 6)
        for value in (999, 2**27, 2**255)
    ]
    truncated_cases = [valid_words[:length] for length in range(len(valid_words))]
    # All 40 offsets point to the same 40-element array.
    aliased_words = [32, 40, *[40 * 32] * 40, 40, *[7] * 40]
    for words in (valid_words, aliased_words, *out_of_bounds_cases, *truncated_cases):
        emit_log(b"".join(map(number, words)))
    feed = chain.dataset().feed
    assert collect_sorted_rows(decode_events(feed), "log_index", "values") == [
        (0, ['[["7"],[]]'])
    ]
    assert collect_sorted_rows(
        classify_logs(feed).filter("log_index > 0").select("reason").distinct()
    ) == [("bad_data",)]


@pytest.mark.parametrize(
    "name",
    ["fixed128x18", "uint8[0]", "()", "(uint8", "(uint8)(bool)", "uint8[x]", "int"],
)
def test_unsupported_abi_type_raises(name):
    with pytest.raises(ConfigurationError, match="unsupported"):
        abi_type(name)
