"""Test block-max search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meteospark.llm import queries, queries_sql
from meteospark.llm.block_search import BlockIndex, top_k
from tests.comparison import assert_same_rows
from tests.llm.helpers import embeddings, run_sql


def brute_force_top_k(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
            if vec_id != query_id
        }
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for vec_id, score in scores.items()
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(rows)


def test_search_matches_reference_sql_on_sample_data(spark, small_dir):
    expected = run_sql(queries_sql.NEAREST_VECTORS_SQL, small_dir, "embeddings")
    assert_same_rows(queries.find_nearest_vectors(spark, small_dir), expected)


@pytest.mark.parametrize("size", [1 / 256, 1e3, 1e6 + 1 / 256, 1e30])
def test_handles_ties_and_extreme_magnitudes_across_tiles(spark, size):
    vectors = dict(
        zip(
            range(-300, 300, 2),
            (np.random.default_rng(0).integers(-1, 2, (300, 4)) * size).tolist(),
        )
    )
    df = embeddings(spark, vectors.items())
    result = top_k(df.filter("vec_id % 6 = 0"), df, k=3, block_rows=4, tile_rows=60)
    assert sorted(result.collect()) == brute_force_top_k(
        vectors, list(range(-300, 300, 6)), 3
    )


def test_prunes_most_blocks_when_adjacent_documents_share_terms():
    rng = np.random.default_rng(1)
    vectors = np.zeros((4000, 200))
    for row, vector in enumerate(vectors):
        vector[row // 100 * 5 + np.arange(5)] = rng.integers(-20, 100, 5)
    index = BlockIndex(np.arange(4000), vectors, 16)
    query_rows = np.arange(0, 4000, 100)
    query_ids, neighbour_ids, _ = index.search(vectors[query_rows], query_rows, 5)
    for row in query_rows:
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[row])
            if vec_id != row
        )
        assert neighbour_ids[query_ids == row].tolist() == [
            vec_id for _, vec_id in expected[:5]
        ]
    assert index.blocks_scored < 0.05 * 40 * 250


def test_handles_multiple_query_batches(spark):
    quantized = np.random.default_rng(2).integers(-3, 4, (2500, 6))
    scores = (quantized @ quantized.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    df = embeddings(spark, enumerate((quantized / 256).tolist()))
    result = (
        top_k(df, df)
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )
    assert (
        result["vec_id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )


def test_handles_invalid_vectors_duplicates_and_empty_input(spark):
    valid_vectors = {0: [1.0, -0.001], 1: [0.5], 2: [], 3: [0.0, 0.25, 9.0]}
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(
        spark, [*valid_vectors.items(), *valid_vectors.items(), *invalid_rows]
    )
    assert sorted(top_k(df, df).collect()) == brute_force_top_k(
        valid_vectors, list(valid_vectors), 5
    )
    assert top_k(df, df.limit(0)).collect() == top_k(df.limit(0), df).collect() == []
