"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blockweir.errors import ConfigurationError
from blockweir.llm.bpe import Vocabulary, decode, encode
from blockweir.llm.bpe.codec import Decoder, Encoder
from blockweir.llm.bpe.merging import Merger
from blockweir.llm.queries import token_round_trip
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import sample_folder

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "　",
    "\xa0",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "'re",
    "'ll",
    "s",
    "re",
    "the",
    "é",
]
TEXT_FRAGMENTS += [
    "中文",
    "😀",
    "1",
    "٣",
    "!",
    "\0",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
    "a" * 70,
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=20))
def test_encoding_matches_reference_and_round_trips(encoder, decoder, library, texts):
    ids = encoder(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decoder(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(decoder, library, ids):
    assert decoder(pa.array([ids], pa.list_(pa.int32())))[0].as_py() == library.decode(
        ids, skip_special_tokens=False
    )


def test_scan_and_heap_merges_match_including_ties(vocabulary):
    words = pa.array(
        [b"a" * count for count in range(1, 40)]
        + generate_text(1, 300).encode().split()
    )
    assert Merger(vocabulary).token_ids(words) == Merger(
        vocabulary, short_word_bytes=1
    ).token_ids(words)


def test_sample_digests_match_reference(spark, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    result = token_round_trip(spark, str(sample_folder("sf0.001")))
    assert collect_sorted_rows(result) == sorted(
        map(build_expected_row, load_sample_rows("documents"))
    )


def test_handles_edge_case_rows(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 50_000),
        (None, generate_text(1, 50_000)),
    ]
    encoded = encode(with_extra_columns(table(spark, rows), "ids", "other"), vocabulary)
    assert collect_sorted_rows(decode(encoded, vocabulary)) == [
        (
            doc_id,
            text or "",
            library.encode(text or "", add_special_tokens=False).ids,
            "other",
        )
        for doc_id, text in rows
    ]
    assert encode(table(spark, []), vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    df = table(
        spark,
        [(1, None), (2, []), (3, [64, None, -5, 10**6, 65])],
        "doc_id long, ids array<long>",
    )
    assert collect_sorted_rows(decode(df, vocabulary), "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "ab"),
    ]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ConfigurationError):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
