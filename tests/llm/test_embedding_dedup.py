"""Test embedding deduplication links, link counts and groups against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meteospark.llm.embedding_dedup import find_duplicate_groups
from meteospark.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from meteospark.llm.vectors import prepare_vectors
from meteospark.session import materialize
from tests.llm.helpers import embeddings, reference_connected_components


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = reference_connected_components(np.argwhere(adjacency).tolist())
    return [
        (vec_id, count - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, count in enumerate(adjacency.sum(axis=1).tolist())
    ]


def make_near_threshold_pairs(
    num_pairs: int, min_cosine: float = 0.89, max_cosine: float = 0.92
) -> np.ndarray:
    """Generate random vector pairs with cosine similarity between ``min_cosine`` and ``max_cosine``."""
    rng = np.random.default_rng(2)
    base, orthogonal = l2_normalize(rng.normal(size=(2, num_pairs, 64)))
    orthogonal = l2_normalize(orthogonal - base * np.vecdot(base, orthogonal)[:, None])
    cosine = rng.uniform(min_cosine, max_cosine, (num_pairs, 1))
    return np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])


def test_recall_of_pairs_just_above_the_threshold(spark):
    vectors = make_near_threshold_pairs(2000)
    result = sorted(
        find_duplicate_groups(embeddings(spark, enumerate(vectors.tolist()))).collect()
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row[:4] in (expected_row, (row.vec_id, 0, row.vec_id, True))
        for row, expected_row in zip(result, expected)
    )
    recall = sum(row.n_links for row in result) / sum(row[1] for row in expected)
    assert recall >= 0.95
    assert result[0].audited_recall == pytest.approx(recall, abs=0.02)


def test_falls_back_to_full_vectors_when_sketches_are_inconclusive(spark):
    vectors = make_near_threshold_pairs(100, 0.9 - 1e-10, 0.9 + 1e-10)
    result = find_duplicate_groups(embeddings(spark, enumerate(vectors.tolist()))).drop(
        "audited_recall"
    )
    expected = brute_force_dedup(vectors)
    assert {row[1] for row in expected} == {0, 1}
    assert sorted(result.collect()) == expected


def test_counts_are_exact_for_clusters_larger_than_max_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.normal(size=(5, 32)))
    centres[4] = l2_normalize(centres[3] + 0.3 * centres[4])
    cluster_specs = [(12, 0.01), (150, 0.01), (120, 0.045), (60, 0.001), (60, 0.001)]
    clusters = [
        centre + noise * rng.normal(size=(size, 32))
        for centre, (size, noise) in zip(centres, cluster_specs)
    ]
    duplicates = np.repeat([cluster[0] for cluster in clusters], 40, axis=0)
    vectors = rng.permutation(
        np.vstack([*clusters, duplicates, rng.normal(size=(200, 32))])
    )
    result = find_duplicate_groups(
        embeddings(spark, enumerate(vectors.tolist())),
        NNDescentConfig(neighbours=4, max_neighbours=16),
    )
    assert sorted(result.drop("audited_recall").collect()) == brute_force_dedup(vectors)


def test_nn_descent_recovers_links_missed_by_trees_and_grows_neighbour_lists(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 4))
    nodes = materialize(prepare_vectors(embeddings(spark, enumerate(vectors.tolist()))))
    graph, recall = build_neighbour_graph(
        nodes,
        NNDescentConfig(
            neighbours=4, trees=2, leaf_rows=5, max_passes=1, min_recall=0.9
        ),
    )
    assert recall >= 0.9
    assert graph.groupBy("vec_id").count().agg({"count": "max"}).first()[0] >= 16


def test_warns_when_recall_audit_fails(spark):
    nodes = materialize(
        prepare_vectors(
            embeddings(spark, enumerate(make_near_threshold_pairs(300).tolist()))
        )
    )
    with pytest.warns(UserWarning, match="audited links"):
        _, recall = build_neighbour_graph(
            nodes, NNDescentConfig(neighbours=1, trees=1, leaf_rows=2, max_passes=1)
        )
    assert recall < 0.9


def test_handles_invalid_vectors_duplicates_and_empty_input(spark):
    rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [1e300]),
        (3, [1e-300, -0.0]),
        (4, [0.0, 1.0]),
        (None, [0.0, 1.0]),
    ]
    invalid_rows = list(
        enumerate(
            [None, [], [0.0], [0.0], [1.0, None], [math.nan], [math.nan], [math.inf]],
            start=5,
        )
    )
    result = find_duplicate_groups(embeddings(spark, rows + invalid_rows)).drop(
        "audited_recall"
    )
    expected_group = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert sorted(result.collect()) == expected_group + [
        (vec_id, 0, vec_id, True) for vec_id in range(4, 13)
    ]
    assert find_duplicate_groups(embeddings(spark, [])).collect() == []
