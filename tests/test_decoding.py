"""Tests for log routing, validation and decoding. The corrupted logs are synthetic."""

import pytest

from blockweir.ingest.decoding import (
    decode_events,
    decode_dynamic_parameters,
    classify_logs,
)
from blockweir.ingest.routing import deduplicate_listed_logs, summarize_unlisted_events
from tests.support.chain import address, word
from tests.support.compare import collect_sorted_rows


def replace_word(data: str, index: int, value: int) -> str:
    start = 2 + 64 * index
    return f"{data[:start]}{value:064x}{data[start + 64 :]}"


def test_decodes_integers_of_any_width_exactly(chain):
    numbers = [
        0,
        10**38 - 1,
        10**38,
        2**256 - 1,
        *(2**bits - offset for bits in range(1, 256, 3) for offset in (0, 1)),
    ]
    for number in numbers:
        chain.logged("Approval", owner=2**255 + 0xAB, spender=2, tokens=number)
    decoded = collect_sorted_rows(
        decode_events(chain.dataset().feed), "log_index", "values"
    )
    assert decoded == [
        (index, [address(0xAB), address(2), str(number)])
        for index, number in enumerate(numbers)
    ]


def test_decodes_bytes_of_any_length_without_truncation_or_padding(chain):
    payloads = [
        bytes(index % 251 for index in range(length))
        for length in (0, 3, 32, 33, 40_000)
    ]
    for payload in payloads:
        log = chain.logged("IndexingRewardsCollected", poi_metadata=payload)
        log["data"] = log["data"].upper()
    dataset = chain.dataset()
    assert collect_sorted_rows(
        decode_dynamic_parameters(dataset.logs, dataset.catalog),
        "byte_length",
        "content",
    ) == [(len(payload), f"0x{payload.hex()}") for payload in payloads]


def test_decodes_arbitrary_abi_layouts(chain):
    param_specs = [
        ("bool", False),
        ("uint64", True),
        ("bytes", False),
        ("bytes", True),
        ("bytes", False),
        ("bool", True),
    ]
    param_specs += [
        ("string", False),
        ("string", False),
        ("bytes4", False),
        ("string", True),
    ]
    inputs = [
        {"param_name": name, "abi_type": abi_type, "is_indexed": is_indexed}
        for name, (abi_type, is_indexed) in zip("abcdefghij", param_specs)
    ]
    for index, (event_name, event_inputs) in enumerate(
        {"Mixed": inputs, "Paused": []}.items()
    ):
        row = {
            "contract_alias": "token",
            "event_name": event_name,
            "topic0": word(index),
            "inputs": event_inputs,
        }
        chain.tables["abi_events"].append(row)
        chain.contract("token")["event_names"].append(event_name)
    text_params = {"g": "Größe".encode(), "h": b"\xff", "i": 0xCAFE0001 << 224, "j": 5}
    chain.logged(
        "Mixed", a=2**200, b=7, c=b"\x01", d=0xCD, e=b"\x02\x03", f=0, **text_params
    )
    chain.logged("Paused")
    expected_strings = ["Größe", "\N{REPLACEMENT CHARACTER}", "0xcafe0001", word(5)]
    assert collect_sorted_rows(
        decode_events(chain.dataset().feed), "table_name", "values"
    ) == [
        (
            "token__mixed",
            ["true", "7", "0x01", word(0xCD), "0x0203", "false", *expected_strings],
        ),
        ("token__paused", []),
    ]


def test_rejected_logs_get_first_applicable_reason(chain):
    # This event's data has five head words (the third is an offset), then a length word and a five-byte payload.
    cases = [
        (None, lambda topics, data: {}),
        (None, lambda topics, data: {"data": data[: 2 + 6 * 64 + 10]}),
        (None, lambda topics, data: {"data": data + "ffff"}),
        (None, lambda topics, data: {"data": replace_word(data, 2, 1)}),
        ("bad_topics", lambda topics, data: {"topics": topics[:-1], "data": None}),
        ("bad_topics", lambda topics, data: {"topics": [*topics, word(0)]}),
        ("bad_topics", lambda topics, data: {"topics": [*topics[:-1], None]}),
        ("bad_topics", lambda topics, data: {"topics": [*topics[:-1], word(0)[:-2]]}),
        (
            "bad_topics",
            lambda topics, data: {"topics": [*topics[:-1], word(0)[:-1] + "\n"]},
        ),
        ("bad_topics", lambda topics, data: {"topics": [*topics[:-1], word(0)[:-1]]}),
        ("bad_topics", lambda topics, data: {"topics": [*topics[:-1], word(0) + "00"]}),
        ("bad_topics", lambda topics, data: {"topics": [*topics[:-1], "0x"]}),
        ("bad_topics", lambda topics, data: {"topics": [*topics[:-1], ""]}),
        (
            "bad_topics",
            lambda topics, data: {"topics": [*topics[:-1], "00" + word(0)[2:]]},
        ),
        ("bad_data", lambda topics, data: {"data": None, "block_hash": word(666)}),
        ("bad_data", lambda topics, data: {"data": ""}),
        ("bad_data", lambda topics, data: {"data": data + "f"}),
        ("bad_data", lambda topics, data: {"data": data + "é"}),
        ("bad_data", lambda topics, data: {"data": data[:-2] + "-1"}),
        ("bad_data", lambda topics, data: {"data": data[: 2 + 6 * 64 + 8]}),
        ("bad_data", lambda topics, data: {"data": replace_word(data, 2, 2**256 - 1)}),
        ("bad_data", lambda topics, data: {"data": replace_word(data, 2, 2**28 - 1)}),
        ("bad_data", lambda topics, data: {"data": replace_word(data, 2, 2**32 + 160)}),
        (
            "bad_data",
            lambda topics, data: {"data": replace_word(data, 2, 197) + "000000"},
        ),
        ("bad_data", lambda topics, data: {"data": replace_word(data, 5, 2**64)}),
        ("no_header", lambda topics, data: {"block_number": 2}),
        ("orphaned", lambda topics, data: {"block_hash": word(666)}),
    ]
    for _, make_overrides in cases:
        log = chain.logged("QueryDisputeCreated", attestation=b"proof")
        log |= make_overrides(log["topics"], log["data"])
    reasons = collect_sorted_rows(
        classify_logs(chain.dataset().feed), "log_index", "reason"
    )
    assert reasons == [(index, reason) for index, (reason, _) in enumerate(cases)]


@pytest.fixture
def mixed_logs(chain):
    chain.contract("curation")["start_block"] = 10
    listed_log = chain.logged("Signalled", 10)
    listed_log["address"] = listed_log["address"].upper()
    chain.tables["raw_logs"].append(listed_log)
    chain.logged("Signalled", 9)
    chain.logged("Signalled", 11)["address"] = address(404)
    chain.logged("Signalled", 12)["address"] = chain.contract("escrow")["address"]
    chain.logged("Signalled", 13)["topics"] = []
    chain.logged("Signalled", 14)["topics"] = None
    chain.logged("Collected", 15)
    return chain.dataset()


def test_listed_logs_are_filtered_by_address_start_block_and_allowlist(mixed_logs):
    listed_df = deduplicate_listed_logs(mixed_logs.logs, mixed_logs.catalog)
    assert collect_sorted_rows(listed_df, "block_number", "table_name", "copies") == [
        (10, "curation__signalled", 2)
    ]


def test_unlisted_summary_resolves_event_names_only_from_emitting_contract(mixed_logs):
    summary_df = summarize_unlisted_events(mixed_logs.logs, mixed_logs.catalog)
    assert collect_sorted_rows(
        summary_df, "contract_alias", "event_name", "logs", "first_block"
    ) == [
        ("curation", "Collected", 1, 15),
        ("curation", None, 2, 13),
        ("escrow", None, 1, 12),
    ]
