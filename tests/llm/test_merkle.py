"""Tests for the Merkle dataset manifest, checked against a list-based reference implementation."""

from hashlib import sha256
from itertools import batched, groupby
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from blockweir.errors import ConfigurationError
from blockweir.llm.merkle import (
    Layout,
    Manifest,
    compute_root_from_proof,
    proof_digest,
    write_manifest,
)
from blockweir.operators import running
from tests.llm.corpus import generate_text, table, with_extra_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.sessions import NO_BROADCAST, session_with

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and an inclusion proof for each of ``nodes``."""
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [list(group) for group in batched(nodes, arity)]
        for leaf, proof in enumerate(proofs):
            parent, position = divmod(leaf // arity ** len(proof), arity)
            proof.append((groups[parent][:position], groups[parent][position + 1 :]))
        nodes = [digest(*group) for group in groups]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 8) -> tuple[str, list[tuple]]:
    """Return the manifest root and a (row, subroot, proof) tuple for each row."""
    ordered = sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            plain_leaf(row),
        ),
    )
    shards = [list(shard) for _, shard in groupby(ordered, lambda row: row[2])]
    trees = [
        reference_tree([plain_leaf(row) for row in shard], arity) for shard in shards
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return root, [
        (row, subroot, proof + subroot_proof)
        for shard, (subroot, proofs), subroot_proof in zip(
            shards, trees, subroot_proofs
        )
        for row, proof in zip(shard, proofs)
    ]


def reference_proof_digest(proof: list[tuple]) -> str:
    return digest(*(sibling for left, right in proof for sibling in left + right))


def make_documents(shard_sizes: dict) -> list[tuple]:
    langs = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    ids = Random(0).sample(range(-50, 5000), len(langs))
    return [
        (doc_id, "web", lang, 7, f"Text {doc_id}") for doc_id, lang in zip(ids, langs)
    ]


@pytest.mark.parametrize(("arity", "settings"), [(8, NO_BROADCAST), (2, {})])
def test_roots_and_proofs_match_reference_on_edge_cases(
    spark, monkeypatch, arity, settings
):
    monkeypatch.setattr(running, "MIN_SLICE_ROWS", 8)
    rows = make_documents(
        {"en": 59, None: 9, "": 8, "de": 1, "Z": 2, "é": 1, "～": 1, "😀": 1, "a": 1}
    )
    rows += [
        (None, None, "en", None, None),
        (None, "", "en", 0, ""),
        rows[0],
        rows[0],
        (rows[1][0], *rows[2][1:]),
    ]
    rows.append((9000, "-", "en", 1, generate_text(1, 200_000)))
    docs = with_extra_columns(
        table(session_with(spark, settings), rows, DOCUMENT_SCHEMA),
        "id",
        "shard",
        "digest",
        "index",
        "copy",
    )
    manifest = write_manifest(docs, layout=Layout(arity=arity))

    root, expected = reference_manifest(rows, arity)
    proof_col = col("proof")
    digests = proof_digest(proof_col), compute_root_from_proof(col("leaf"), proof_col)
    actual = manifest.proofs().select("doc_id", "leaf", "subroot", *digests)
    assert manifest.root == root
    assert_same_rows(
        actual.collect(),
        [
            (row[0], plain_leaf(row), subroot, reference_proof_digest(proof), root)
            for row, subroot, proof in expected
        ],
    )
    assert collect_sorted_rows(manifest.verify(docs), "verified") == [(True,)] * len(
        rows
    )


def test_stored_manifest_detects_modified_and_unknown_rows(spark, tmp_path):
    rows = [
        (1, "web", "en", 1, "a"),
        (2, "web", "en", 1, "b"),
        (3, "web", "en", 0, None),
        (4, "web", None, 1, "d"),
    ]
    write_manifest(table(spark, rows, DOCUMENT_SCHEMA), str(tmp_path))
    manifest = Manifest(spark, str(tmp_path))
    en_subroot = digest(*map(plain_leaf, rows[:3]))
    assert collect_sorted_rows(manifest.subroots()) == [
        ("en", 3, en_subroot),
        (None, 1, plain_leaf(rows[3])),
    ]
    assert manifest.root == digest(plain_leaf(rows[3]), en_subroot)

    modified_rows = [
        rows[0],
        (2, "web", "de", 1, "b"),
        (3, "web", "en", 0, ""),
        (5, "web", "en", 1, "e"),
    ]
    assert collect_sorted_rows(
        manifest.verify(table(spark, modified_rows, DOCUMENT_SCHEMA)),
        "doc_id",
        "leaf",
        "verified",
    ) == [
        (1, plain_leaf(rows[0]), True),
        (2, plain_leaf(rows[1]), False),
        (3, plain_leaf(rows[2]), False),
        (5, None, False),
    ]


def test_single_row_and_empty_manifests(spark):
    layout = Layout(["text"], shard_column=None)
    docs = table(spark, [(1, "é")])
    single_row = write_manifest(docs, layout=layout)
    empty = write_manifest(docs.limit(0), layout=layout)
    assert (single_row.root, empty.root) == (digest("2:é"), None)
    assert collect_sorted_rows(single_row.verify(docs), "proof", "verified") == [
        ([], True)
    ]
    assert collect_sorted_rows(empty.verify(docs), "proof", "verified") == [
        (None, False)
    ]
    assert empty.verify(docs.limit(0)).collect() == []
    assert single_row.faults().collect() == empty.faults().collect() == []
    assert (
        empty.updated(docs).root
        == single_row.updated(docs.limit(0)).root
        == single_row.root
    )


def test_changes_since_reports_added_removed_and_changed_rows(spark):
    def build_manifest(rows: list[tuple], layout: Layout = Layout()) -> Manifest:
        docs = table(
            spark,
            [(doc_id, "web", lang, 1, text) for doc_id, lang, text in rows],
            DOCUMENT_SCHEMA,
        )
        return write_manifest(docs, layout=layout)

    common_rows = [
        (1, "fr", "a"),
        (2, "en", "b"),
        (3, "en", "twice, later thrice"),
        (3, "en", "twice, later thrice"),
    ]
    old = build_manifest(
        [
            *common_rows,
            (4, "en", None),
            (5, "en", "moves"),
            (6, None, "goes"),
            (None, "en", "x"),
        ]
    )
    new = build_manifest(
        [
            *common_rows,
            common_rows[-1],
            (4, "en", ""),
            (5, "de", "moves"),
            (0, "en", "shifts all other leaves"),
        ]
    )
    assert collect_sorted_rows(new.changes_since(old)) == [
        (0, 1, 0, "added"),
        (3, 1, 0, "added"),
        (4, 1, 1, "changed"),
        (5, 1, 1, "changed"),
        (6, 0, 1, "removed"),
        (None, 0, 1, "removed"),
    ]
    assert new.changes_since(new).collect() == []
    assert collect_sorted_rows(
        build_manifest([]).changes_since(old).groupBy("change").sum("rows_removed")
    ) == [("removed", 8)]
    with pytest.raises(ConfigurationError):
        new.changes_since(build_manifest([], Layout(arity=2)))


def test_updated_root_matches_full_rebuild(spark):
    rows = [
        *make_documents({"en": 12, "de": 1, None: 2}),
        (None, "web", "en", 1, "no id"),
    ]
    moved = (rows[0][0], "web", "fr", 1, None)
    reinserted = (rows[1][0], "web", "en", 0, "")
    upserts = [moved, reinserted, *[(-99, None, "en", 1, "twice")] * 2]
    deletes = table(
        spark,
        [
            (doc_id, "ignored")
            for doc_id in (rows[1][0], rows[12][0], rows[12][0], None, 99_999)
        ],
    )
    old = write_manifest(table(spark, [*rows, rows[0], rows[2]], DOCUMENT_SCHEMA))
    new = old.updated(
        with_extra_columns(table(spark, upserts, DOCUMENT_SCHEMA), "id", "gone"),
        with_extra_columns(deletes, "id"),
    )
    assert (
        new.root
        == reference_manifest([*upserts, *rows[2:12], rows[2], *rows[13:15]])[0]
    )


def test_faults_reports_modified_missing_and_extra_nodes(spark, tmp_path):
    original_dir = tmp_path / "original"
    copy_dir = tmp_path / "copy"
    manifest = write_manifest(
        table(spark, make_documents({"en": 20, "de": 1, None: 2}), DOCUMENT_SCHEMA),
        str(original_dir),
    )
    assert manifest.faults().collect() == []

    # Simulate corruption by modifying, dropping or adding nodes.
    def corrupt_node(level: Path, node: dict) -> list[dict]:
        return {
            ("shards/level-0", ":en", 3): [node | {"digest": digest("forged")}],
            ("shards/level-0", ":en", 9): [],
            ("shards/level-0", ":en", 19): [node, node | {"index": 45}],
            ("shards/level-0", ":de", 0): [],
            ("shards/level-1", "", 0): [
                node | {"children": node.get("children", [])[:1]}
            ],
        }.get((level.as_posix(), node["shard"], node["index"]), [node])

    for level in (
        level_dir.relative_to(original_dir)
        for level_dir in original_dir.glob("*/level-*")
    ):
        nodes = pq.read_table(original_dir / level)
        (copy_dir / level).mkdir(parents=True)
        corrupted = [
            record for node in nodes.to_pylist() for record in corrupt_node(level, node)
        ]
        pq.write_table(
            pa.Table.from_pylist(corrupted, nodes.schema),
            copy_dir / level / "nodes.parquet",
        )
    (copy_dir / "manifest.json").write_text(
        (original_dir / "manifest.json").read_text().replace(manifest.root, digest(""))
    )
    assert collect_sorted_rows(Manifest(spark, str(copy_dir)).faults()) == [
        ("shards", "de", None, 0),
        ("shards", "en", 0, 3),
        ("shards", "en", 0, 9),
        ("shards", "en", 0, 45),
        ("shards", None, 0, 1),
        ("shards", None, 1, 0),
        ("top", None, 1, 0),
    ]


def test_rejects_invalid_layout_and_incomplete_manifest(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        Layout(arity=1)
    with pytest.raises(ConfigurationError):
        Manifest(spark, str(tmp_path))
