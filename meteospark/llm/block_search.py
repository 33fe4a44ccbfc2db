"""Exact top-k inner-product search with block-max pruning (based on Mallia, Suel and Tonellotto, SIGIR 2024).

Documents are sorted by id and split into small blocks. Each dimension maps to two terms, one per sign, and each block
stores its per-term maxima. A query computes each block's upper bound as a weighted sum of those maxima, scores blocks
via their forward index in descending bound order, and stops at the first bound below its k-th best score.
Pruning is effective for sparse or well-ordered vectors, but saves little on random ones.

Each pair of document shard and query batch runs in one task, which emits at most k rows per query. Queries in a task
advance in lockstep, each in its own block order, so all queries visiting a block share one matrix multiplication.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.arrays import to_padded_matrix, max_vector_length
from meteospark.llm.vectors import map_all_tiles, prepare_vectors
from meteospark.session import materialize

_LONG = np.iinfo(np.int64)
_NO_MATCHES = np.empty((3, 0), np.int64)

# The number of blocks scored per step starts small and grows to this limit to amortize NumPy's per-call overhead.
_MAX_BLOCKS_PER_STEP = 256
_STEP_GROWTH_FACTOR = 16
_QUERY_BATCH_SIZE = 2048


def top_k(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    scale: float = 256,
    block_rows: int = 16,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top k matches of each query.

    Both inputs have ``(vec_id, embedding)``. Each component x is quantized to ``floor(scale * x)``, and the score is
    the exact integer inner product, clamped to the int64 range. Ties are broken by lowest id and self-matches are
    excluded. A query with fewer than k candidates returns all of them.

    Null ids, null vectors and vectors with a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, other columns are ignored, and empty input produces no rows.
    """
    if min(k, block_rows, tile_rows) < 1:
        raise ValueError("k, block_rows and tile_rows must be positive")
    queries_df, docs_df = (
        materialize(prepare_vectors(df).filter("vector IS NOT NULL"))
        for df in (queries, embeddings)
    )
    search = partial(_search_tile, k, scale, block_rows)
    candidates_df = map_all_tiles(
        queries_df, docs_df, tile_rows, search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class BlockIndex:
    """Block-max index over integer-valued vectors, with a forward index and per-term maxima for each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        sort_order = np.argsort(ids)
        block_starts = np.arange(0, len(ids), block_rows)
        ids = ids[sort_order]
        vectors = vectors[sort_order]
        self._ids = np.split(ids, block_starts[1:])
        self._forward = np.split(vectors, block_starts[1:])
        self._maxima = np.maximum.reduceat(np.hstack([vectors, -vectors]), block_starts)
        self.blocks_scored = 0

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top k matches, best first, as three rows: query ids, matched ids and scores."""
        upper_bounds = _as_longs(
            np.maximum(np.hstack([queries, -queries]), 0) @ self._maxima.T
        )
        pending_blocks = np.argsort(upper_bounds)[:, ::-1]
        step_size = 1
        top_matches = _NO_MATCHES
        kth_ids = np.full(len(queries), _LONG.max)
        kth_scores = np.full(len(queries), _LONG.min)
        while (
            should_score := _select_queries_per_block(
                upper_bounds, pending_blocks[:, :step_size], kth_scores
            )
        ).any():
            candidates = [top_matches]
            for block in np.flatnonzero(should_score.any(axis=1)):
                active_queries = np.flatnonzero(should_score[block])
                scores = _as_longs(queries[active_queries] @ self._forward[block].T)
                rows, cols = divmod(
                    np.flatnonzero(scores >= kth_scores[active_queries, None]),
                    scores.shape[1],
                )
                query_indices, ids, scores = matches = np.array(
                    [active_queries[rows], self._ids[block][cols], scores[rows, cols]]
                )
                candidates.append(
                    matches[
                        :,
                        (scores > kth_scores[query_indices])
                        | (ids <= kth_ids[query_indices]),
                    ]
                )
            top_matches, ranks = _rank_matches(np.hstack(candidates), query_ids, k)
            query_indices, ids, scores = top_matches[:, ranks == k]
            kth_ids[query_indices], kth_scores[query_indices] = ids, scores
            pending_blocks = pending_blocks[:, step_size:]
            step_size = min(_STEP_GROWTH_FACTOR * step_size, _MAX_BLOCKS_PER_STEP)
            self.blocks_scored += np.count_nonzero(should_score)
        return np.array([query_ids[top_matches[0]], *top_matches[1:]])


def _select_queries_per_block(
    upper_bounds: np.ndarray, blocks: np.ndarray, kth_scores: np.ndarray
) -> np.ndarray:
    """Return a mask of (block, query) pairs to score next. Keep bounds equal to the k-th score: a lower id may tie."""
    should_score = np.zeros(upper_bounds.shape[::-1], bool)
    np.put_along_axis(
        should_score.T,
        blocks,
        np.take_along_axis(upper_bounds, blocks, axis=1) >= kth_scores[:, None],
        axis=1,
    )
    return should_score


def _rank_matches(
    matches: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k non-self matches and their ranks, given rows of query indices, ids and scores."""
    query_indices, ids, scores = matches = matches[
        :, matches[1] != query_ids[matches[0]]
    ]
    matches = matches[:, np.lexsort((ids, ~scores, query_indices))]
    ranks = np.arange(1, len(query_indices) + 1) - np.searchsorted(
        matches[0], matches[0]
    )
    return matches[:, ranks <= k], ranks[ranks <= k]


def _search_tile(
    k: int, scale: float, block_rows: int, queries: pa.Table, documents: pa.Table
) -> pa.Table:
    width = max_vector_length(queries["vector"], documents["vector"])
    query_vectors, doc_vectors = _quantize(
        to_padded_matrix(queries["vector"], width),
        to_padded_matrix(documents["vector"], width),
        scale,
    )
    index = BlockIndex(documents["vec_id"].to_numpy(), doc_vectors, block_rows)
    query_ids = queries["vec_id"].to_numpy()
    batches = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE)
    )
    batch_matches = (
        index.search(query_vectors[batch], query_ids[batch], k) for batch in batches
    )
    return pa.table(
        list(np.hstack([_NO_MATCHES, *batch_matches])),
        names=["query_id", "vec_id", "score"],
    )


def _quantize(
    query_vectors: np.ndarray, doc_vectors: np.ndarray, scale: float
) -> list[np.ndarray]:
    """Scale and floor both matrices, using the fastest dtype that keeps their inner products exact."""
    with np.errstate(over="ignore"):
        matrices = [
            np.nan_to_num(np.floor(scale * matrix))
            for matrix in (query_vectors, doc_vectors)
        ]
    max_abs_score = query_vectors.shape[1] * math.prod(
        int(np.abs(matrix).max(initial=1)) for matrix in matrices
    )
    for limit, dtype in ((2**24, np.float32), (2**53, np.float64), (2**63, np.int64)):
        if max_abs_score < limit:
            return [matrix.astype(dtype) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _as_longs(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(_LONG.min, _LONG.max) if values.dtype == object else values
    ).astype(np.int64)
