"""Tests for best-fit sequence packing, checked against a sequential reference implementation."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blockweir.errors import ConfigurationError
from blockweir.llm.packing import assemble_sequences, chunk_documents, pack, plan_slots
from blockweir.llm.queries import packed_pieces
from tests.llm.corpus import load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import sample_folder

TOKENISED_SCHEMA = "doc_id long, ids array<int>"


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_validated_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    """Check (sequence, offset, length) placements for gaps and overlaps; return sorted token counts per sequence."""
    loads: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, num_chunks, first_sequence, per_sequence, offset in plan_slots(
            Counter(lengths), 20
        )
        for i in range(num_chunks)
    ]
    assert get_validated_loads(placements) == best_fit_loads(lengths, 20)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_sample_chunks_and_sequences_match_reference(spark):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    expected = []
    for row in load_sample_rows("documents"):
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -2048))):
            chunk = ids[max(0, end - 2048) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (row["doc_id"], chunk_index, end - len(chunk), len(chunk), checksum)
            )
    result = packed_pieces(spark, str(sample_folder("sf0.001"))).collect()
    assert sorted(row[:5] for row in result) == sorted(expected)
    loads = get_validated_loads(
        [(row.sequence_id, row.offset, row.length) for row in result]
    )
    assert loads == best_fit_loads([row.length for row in result], 2048)


def test_splits_only_documents_exceeding_capacity(spark):
    docs = table(
        spark,
        [(1, None), (2, []), (3, [7, 8, 9]), (4, [1, 2, 3, 4, 5, 6, 7, 8])],
        TOKENISED_SCHEMA,
    )
    assert collect_sorted_rows(
        chunk_documents(
            with_extra_columns(docs, "_ids", "length"), end_id=0, capacity=4
        )
    ) == [
        (1, 0, 0, 1, [0]),
        (2, 0, 0, 1, [0]),
        (3, 0, 0, 4, [7, 8, 9, 0]),
        (4, 0, 0, 1, [1]),
        (4, 1, 1, 4, [2, 3, 4, 5]),
        (4, 2, 5, 4, [6, 7, 8, 0]),
    ]


def test_packs_duplicate_rows_null_ids_and_long_documents(spark):
    docs = table(
        spark,
        [(1, [5])] * 7 + [(None, [6, 6])] * 3 + [(2, [9] * 100_003)],
        TOKENISED_SCHEMA,
    )
    packed = pack(
        with_extra_columns(
            chunk_documents(docs, 0, 8), "_rank", "_slot", "_lot", "count", "offset"
        ),
        8,
    )
    rows = packed.collect()
    assert {(row["_rank"], row["_lot"], row["count"]) for row in rows} == {
        ("_rank", "_lot", "count")
    }
    loads = get_validated_loads(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert loads == sorted(best_fit_loads([2] * 7 + [3] * 3 + [4], 8) + [8] * 12_500)
    token_counts = Counter(
        token for row in assemble_sequences(packed).collect() for token in row.ids
    )
    assert token_counts == {5: 7, 6: 6, 9: 100_003, 0: 11}


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(chunk_documents(table(spark, [], TOKENISED_SCHEMA), 0)).collect() == []
    with pytest.raises(ConfigurationError, match="2 pieces"):
        pack(
            table(spark, [(1, 9), (2, None), (3, 8)], "doc_id long, length long"),
            8,
            ["doc_id"],
        )
