"""Tests for SimHash fingerprints, the Gray-order index and grouping, against a brute-force pairwise reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from blockweir.errors import ConfigurationError
from blockweir.llm.gray_index import GrayTree, find_hamming_links, plan_layouts
from blockweir.llm.queries import simhash_groups
from blockweir.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    generate_text,
    load_sample_rows,
    reference_connected_components,
    table,
    with_extra_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import sample_folder


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_values(seed: int, count: int) -> list[int]:
    """Generate signed 64-bit values, most within a small Hamming distance of another value."""
    rng, values = Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return sorted({value - 2**64 * (value >> 63) for value in values})


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint(
        (generate_text(1, 70_000) + " x" * 140_000).encode()
    ) == fingerprint(b"x x x x")


@pytest.mark.parametrize("count", [2, 5, 17, 400])
def test_gray_tree_search_matches_brute_force(count):
    values = generate_clustered_values(count, count)
    bits = np.array(values)
    batches = GrayTree(bits).search(
        bits, np.arange(len(bits)), max_distance=4, lead_mask=0
    )
    assert sorted(
        (values[b], values[a]) for batch in batches for a, b in zip(*batch)
    ) == find_near_pairs(values, 4)


@pytest.mark.parametrize(
    ("fingerprints", "layouts"), [(10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_near_pairs_share_a_layout_prefix_at_any_scale(fingerprints, layouts):
    plan = plan_layouts(fingerprints, 4)
    rng = Random(0)
    prefixes = [
        [low + bit for low, width in layout.blocks for bit in range(width)][
            : layout.lead_bits
        ]
        for layout in plan
    ]
    assert len(plan) == layouts
    for flipped_bits in (set(rng.sample(range(64), 4)) for _ in range(2000)):
        assert any(map(flipped_bits.isdisjoint, prefixes))


def test_links_span_pages_of_a_skewed_prefix(spark, tmp_path):
    values = generate_clustered_values(1, 600)
    links = collect_sorted_rows(
        find_hamming_links(
            table(spark, zip(values), "fingerprint long"),
            4,
            str(tmp_path),
            page_rows=16,
        )
    )
    assert reference_connected_components(
        values, links
    ) == reference_connected_components(values, find_near_pairs(values, 4))


def test_sample_groups_match_brute_force(spark):
    hashes = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in load_sample_rows("documents")
    }
    links = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    group_ids = reference_connected_components(hashes, links)
    expected = [
        (doc, f"{value:016x}", group_ids[doc], group_ids[doc] == doc)
        for doc, value in sorted(hashes.items())
    ]
    assert (
        links
        and collect_sorted_rows(simhash_groups(spark, str(sample_folder("sf0.001"))))
        == expected
    )


def test_deduplication_keeps_one_document_per_group_for_edge_cases(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 200) for seed in range(4))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text_a),
        (4, text_a),
        (5, text_a),
        (None, text_a),
    ]
    rows += [(6, text_b), (6, text_c), (None, text_d)]
    docs = with_extra_columns(table(spark, rows), "_key", "kept", "fingerprint")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted_rows(deduped, "doc_id", "text") == [
        (1, None),
        (4, text_a),
        *sorted([(6, text_b), (6, text_c)]),
        (None, text_d),
    ]


def test_empty_input_and_invalid_max_distance(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        near_duplicate_groups(table(spark, []), max_distance=64)
