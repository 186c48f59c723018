"""Tests for near-duplicate embedding detection, using brute-force cosine similarity as the reference."""

import numpy as np
import pytest

from blockweir.errors import ConfigurationError
from blockweir.llm.embeddings import cluster_embeddings, estimate_link_recall
from blockweir.llm.multi_index import fit_multi_index, multi_sequence
from blockweir.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    load_sample_rows,
    reference_connected_components,
    table,
    with_extra_columns,
)
from tests.support.compare import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cells_are_probed_in_ascending_distance_order():
    left = [(0.0, 7), (2.0, 3), (9.0, 1)]
    right = [(0.0, 4), (1.0, 5), (3.5, 6)]
    assert list(multi_sequence(left, right, 5.0)) == [
        (7, 4),
        (7, 5),
        (3, 4),
        (3, 5),
        (7, 6),
    ]


def test_fine_grid_reaches_target_recall_with_few_probes():
    rng = np.random.default_rng(1)
    index = fit_multi_index(
        l2_normalize(rng.standard_normal((4000, 64))),
        10**6,
        min_cosine=0.98,
        target_recall=0.99,
    )
    vectors = l2_normalize(rng.standard_normal((2000, 64)))
    perturbed = l2_normalize(
        vectors + 0.2 * l2_normalize(rng.standard_normal((2000, 64)))
    )
    probed_cells = list(zip(index.cells(vectors), index.cells(perturbed)))
    assert (
        np.mean([left[0] in right or right[0] in left for left, right in probed_cells])
        >= 0.98
    )
    assert (
        np.mean([len(left) for left, _ in probed_cells]) < 8
        and len({left[0] for left, _ in probed_cells}) > 1000
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.standard_normal((700, 32)))
    # A third of the rows form a dense cluster around one vector, and many pairs lie right at the threshold.
    centroid_ids = np.concatenate([np.zeros(800, int), rng.integers(700, size=1600)])
    vectors = centroids[centroid_ids] + 0.14 * l2_normalize(
        rng.standard_normal((len(centroid_ids), 32))
    )
    vectors = np.vstack([vectors, vectors[790:830], 3 * vectors[830:840]])
    labels = rng.integers(2, size=len(vectors))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected_components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    ids, n_links, components, is_kept = map(
        np.array, zip(*collect_sorted_rows(cluster_embeddings(df, tile_rows=128)))
    )
    is_dense = adjacency.sum(axis=1) > 20
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        is_kept == (ids == components)
    ).all()
    assert all(
        n_links[mask].sum() >= 0.99 * adjacency[mask].sum()
        for mask in (is_dense, ~is_dense)
    )
    assert (
        components == [expected_components[vec_id] for vec_id in ids]
    ).mean() >= 0.995


def test_recall_is_measured_against_exact_search(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [9.0, 0.1], 0),
        (3, [1.0, 0.0], 0),
        (4, [1.0, 0.0], 1),
        (5, [0.0, 1.0], 0),
    ]
    vectors = table(spark, rows, VECTOR_SCHEMA)
    partial_link_counts = table(
        spark, [(1, 1), (2, 0), (3, 1), (4, 0), (5, 0)], "vec_id long, n_links long"
    )
    assert estimate_link_recall(vectors, partial_link_counts) == pytest.approx(1 / 3)
    assert (
        estimate_link_recall(vectors.filter("vec_id > 3"), partial_link_counts) is None
    )


def test_handles_edge_case_rows(spark):
    base = [1.0, 2.0, 3.0]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [nan, 2.0, 3.0],
        [inf, 2.0, 3.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, base, None),
        (21, base, None),
        (22, base, 1),
        (23, [*base, 0.0], 0),
        (24, [1.0] * 3000, 0),
    ]
    rows += [
        (30, base, 0),
        (30, base, 0),
        (31, [1e300, 2e300, 3e300], 0),
        (None, base, 0),
    ]
    result = cluster_embeddings(
        with_extra_columns(
            table(spark, rows, VECTOR_SCHEMA), "node", "n_links", "cells"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), *range(20, 25)]]
    assert collect_sorted_rows(result) == [
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]


def test_vector_with_null_element_does_not_match_shorter_vector(spark):
    rows = [
        (0, [1.0, None, 2.0, 3.0], 0),
        (1, [1.0, 2.0, 3.0], 0),
        (2, [1.0, 2.0, 3.0], 0),
    ]
    vectors = table(
        spark,
        [*rows, (3, [0.0, 1.0, 2.0, 3.0], None)],
        "vec_id long, embedding array<float>, label int",
    )
    assert collect_sorted_rows(cluster_embeddings(vectors)) == [
        (0, 0, 0, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_query_matches_brute_force_on_sample_with_injected_duplicates(spark, tmp_path):
    sample = load_sample_rows("embeddings", "sf0.1")
    rng = np.random.default_rng(0)
    source_indices = np.concatenate(
        [np.arange(len(sample)), rng.integers(300, size=900)]
    )
    vectors = l2_normalize(np.array([sample[i]["embedding"] for i in source_indices]))
    vectors[len(sample) :] += rng.uniform(0, 0.22, (900, 1)) * l2_normalize(
        rng.standard_normal((900, vectors.shape[1]))
    )
    labels = np.array([sample[i]["label"] for i in source_indices])
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    table(spark, rows, VECTOR_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")

    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected_components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    ids, n_links, components, _ = map(
        np.array, zip(*collect_sorted_rows(embedding_duplicates(spark, str(tmp_path))))
    )
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.99 * adjacency.sum() > 2000
    assert (
        components == [expected_components[vec_id] for vec_id in ids]
    ).mean() >= 0.995


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        cluster_embeddings(table(spark, [], VECTOR_SCHEMA), label_column=None).collect()
        == []
    )
    with pytest.raises(ConfigurationError):
        cluster_embeddings(table(spark, [], VECTOR_SCHEMA), min_cosine=1.5)
