"""Build a cosine nearest-neighbour graph using NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector keeps a short list of its nearest neighbours so far, initialized from the leaves of random projection trees.
Each iteration compares a vector's forward and reverse neighbours pairwise, and adds candidates that are closer than a
list's worst entry. A list containing only links (pairs with cosine similarity at or above the threshold) may be
truncated, so its capacity doubles. After convergence, recall is measured on a sample against a brute-force search.
If it is too low, new trees are built and the descent resumes.

The descent shuffles only vector sketches and treats every pair that could reach the threshold as a link. Borderline
pairs are verified against the full vectors before each recall check.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.sketches import Sketches
from meteospark.llm.tasks import map_batches, map_groups, map_slices
from meteospark.llm.vectors import cosine_matrix, map_all_tiles, normalize_vectors
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

_CODE_BITS = 48
_AUDIT_TILE_ROWS = 2048

# The descent has converged when at most this fraction of the links is new after an iteration.
_CONVERGENCE_THRESHOLD = 0.002

_CANDIDATE_SCHEMA = "vec_id long, other long, cosine float"


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for an NN-descent search.

    Neighbour lists start at ``neighbours`` entries and grow up to ``max_neighbours``. The first pass builds ``trees``
    trees with up to ``leaf_rows`` vectors per leaf. Each later pass doubles the tree count, until recall on a sample
    of ``audit_rows`` vectors reaches ``min_recall`` or ``max_passes`` passes have run.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 64
    trees: int = 8
    leaf_rows: int = 256
    audit_rows: int = 1000
    min_recall: float = 0.97
    max_passes: int = 5

    def __post_init__(self) -> None:
        if (
            not 1 <= self.neighbours <= self.max_neighbours
            or min(self.trees, self.max_passes, self.leaf_rows - 1) < 1
        ):
            raise ValueError(
                "a descent needs a neighbour, a tree, a pass and two rows per leaf"
            )

    @property
    def list_sizes(self) -> list[int]:
        """Neighbour list capacity by link count, doubled until a non-link fits and capped at ``max_neighbours``."""
        sizes = (
            self.neighbours << (n_links // self.neighbours).bit_length()
            for n_links in range(self.max_neighbours + 1)
        )
        return [min(size, self.max_neighbours) for size in sizes]

    @property
    def seed_sizes(self) -> list[int]:
        """Per-tree candidate limit by link count: the links plus the tree's share of ``2 * neighbours``."""
        tree_quota = math.ceil(2 * self.neighbours / self.trees)
        return [
            min(n_links + tree_quota, size)
            for n_links, size in enumerate(self.list_sizes)
        ]

    @property
    def is_link(self) -> Column:
        """Whether an edge's cosine similarity meets the threshold."""
        return F.col("cosine") >= self.threshold


def build_neighbour_graph(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Build the neighbour graph and return its links and their recall on a sample.

    ``nodes`` must contain materialized ``(vec_id, vector)`` rows with unique ids and non-zero vectors.

    Each link points from ``vec_id`` to its neighbour ``other``. ``is_crowded`` flags saturated neighbour lists, which
    already hold the maximum number of links. A warning is issued if recall stays below the target.
    """
    sample = materialize(nodes.orderBy(F.xxhash64("vec_id")).limit(descent.audit_rows))
    tile_counts = map_all_tiles(
        sample,
        nodes,
        _AUDIT_TILE_ROWS,
        partial(_count_exact_links, descent),
        "vec_id long, links long",
    )
    capped_count = F.least(F.sum("links"), F.lit(descent.max_neighbours)).alias("due")
    expected_counts = dict(
        tile_counts.groupBy("vec_id").agg(capped_count).filter("due > 0").collect()
    )

    sketches, graph = Sketches.of(nodes), None
    relaxed = replace(descent, threshold=sketches.band(descent.threshold)[0])
    for pass_idx in range(descent.max_passes):
        graph = _refine_graph(
            sketches.rows,
            _merge_candidates(
                graph,
                _generate_tree_candidates(sketches.rows, relaxed, pass_idx),
                relaxed,
            ),
            relaxed,
        )
        links = sketches.confirmed(
            graph.select("vec_id", "other", "cosine", "is_crowded"), descent.threshold
        )
        if (recall := _compute_recall(links, expected_counts)) >= descent.min_recall:
            return links, recall
    warnings.warn(
        f"the neighbour graph holds only {recall:.1%} of the audited links",
        stacklevel=2,
    )
    return links, recall


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(vec_id, other)`` edges in both directions."""
    return (
        edges.select("vec_id", "other")
        .union(edges.select("other", "vec_id"))
        .distinct()
    )


def _compute_recall(links: DataFrame, expected_counts: dict[int, int]) -> float:
    if not expected_counts:
        return 1.0
    actual_counts = (
        symmetrize_edges(links)
        .filter(F.col("vec_id").isin(list(expected_counts)))
        .groupBy("vec_id")
        .count()
        .collect()
    )
    return sum(
        min(count, expected_counts[vec_id]) for vec_id, count in actual_counts
    ) / sum(expected_counts.values())


def _refine_graph(
    nodes: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge neighbours of neighbours into the graph until it converges."""
    while True:
        graph = _merge_candidates(
            graph, _generate_neighbour_candidates(nodes, graph, descent), descent
        )
        unsaturated_links = graph.filter(descent.is_link & ~F.col("is_crowded"))
        n_new, n_links = unsaturated_links.agg(
            F.count_if("is_new"), F.count("*")
        ).first()
        if n_new <= _CONVERGENCE_THRESHOLD * n_links:
            return graph


def _generate_tree_candidates(
    nodes: DataFrame, descent: NNDescentConfig, pass_idx: int
) -> DataFrame:
    """Generate candidate edges from the leaves of new random projection trees.

    Range partitioning by code and hash spreads even a single dense cluster across many tasks. Each vector is in one
    leaf per tree, so it has few candidates and they can be shuffled directly to the task that merges its list.
    """
    compute_codes = partial(_compute_tree_codes, descent.trees << pass_idx, pass_idx)
    schema = f"vec_id long, vector {dict(nodes.dtypes)['vector']}, codes array<long>"
    encoded = map_slices(
        nodes.select("vec_id", "vector"), compute_codes, schema, "vector"
    )
    sort_keys = ("code", F.xxhash64("code", "vec_id"))
    partitioned = encoded.select(
        "vec_id", "vector", F.explode("codes").alias("code")
    ).repartitionByRange(*sort_keys)
    candidates = map_batches(
        partitioned.sortWithinPartitions(*sort_keys),
        partial(map, partial(_compare_within_leaves, descent)),
        _CANDIDATE_SCHEMA,
    )
    return candidates.repartition("vec_id")


def _generate_neighbour_candidates(
    nodes: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Generate candidate edges by comparing each vector's forward and closest reverse neighbours (the local join).

    To avoid shuffling its vectors, a neighbourhood is skipped if it has no new members or if all of its edges come
    from saturated lists.
    """
    forward_edges = graph.selectExpr(
        "vec_id AS host", "other AS vec_id", "is_new", "NOT is_crowded AS is_open"
    )
    similarity_rank = F.row_number().over(
        Window.partitionBy("other").orderBy(F.desc("cosine"), "vec_id")
    )
    reverse_edges = graph.filter("NOT is_crowded").withColumn("place", similarity_rank)
    reverse_edges = reverse_edges.filter(
        F.col("place") <= descent.max_neighbours
    ).select("other", "vec_id", "is_new", F.lit(True))
    flag_aggs = (F.some(name).alias(name) for name in ("is_new", "is_open"))
    neighbours = (
        forward_edges.union(reverse_edges)
        .repartition("host")
        .groupBy("host", "vec_id")
        .agg(*flag_aggs)
    )
    window = Window.partitionBy("host")
    neighbours = neighbours.withColumn(
        "is_due", F.some("is_new").over(window) & F.some("is_open").over(window)
    )
    neighbours = neighbours.filter("is_due").select("host", "vec_id", "is_new")
    node_states = lookup_join(
        nodes.select("vec_id", "vector"),
        graph.select("vec_id", "bar").distinct(),
        "vec_id",
        how="left",
    )
    return map_groups(
        lookup_join(neighbours, node_states, "vec_id"),
        ["host"],
        partial(_compare_neighbours, descent),
        _CANDIDATE_SCHEMA,
    )


def _merge_candidates(
    graph: DataFrame | None, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge candidates into the graph, keeping each vector's nearest neighbours.

    ``bar`` is the similarity cutoff that later candidates must exceed.
    """
    edges = candidates.withColumn("is_new", F.lit(True))
    if graph is not None:
        edges = edges.union(graph.select(*candidates.columns, F.lit(False)))
    edges = edges.groupBy("vec_id", "other").agg(
        F.max("cosine").alias("cosine"), F.every("is_new").alias("is_new")
    )

    window = Window.partitionBy("vec_id")
    similarity_rank = F.row_number().over(
        window.orderBy(F.desc("cosine"), "is_new", F.xxhash64("vec_id", "other"))
    )
    ranked_edges = edges.withColumn("place", similarity_rank).filter(
        F.col("place") <= descent.max_neighbours
    )
    ranked_edges = ranked_edges.withColumn(
        "links", F.count_if(descent.is_link).over(window).cast("int")
    )
    capacity = F.lit(descent.list_sizes)[F.col("links")]
    is_saturated = F.col("links") == descent.max_neighbours
    last_cosine = F.max(F.when(F.col("place") == capacity, F.col("cosine"))).over(
        window
    )
    cutoff = F.when(is_saturated, float("inf")).otherwise(last_cosine)
    top_edges = ranked_edges.filter(F.col("place") <= capacity)
    return materialize(
        top_edges.select(
            *edges.columns, is_saturated.alias("is_crowded"), cutoff.alias("bar")
        )
    )


def _compute_tree_codes(trees: int, seed: int, nodes: pa.RecordBatch) -> pa.RecordBatch:
    """Append one code per tree to each row: the tree index followed by one sign bit per random hyperplane."""
    unit_vectors = normalize_vectors(nodes["vector"])
    codes = np.empty((len(unit_vectors), trees), np.int64)
    for tree_idx in range(trees):
        hyperplanes = np.random.default_rng([seed, tree_idx]).standard_normal(
            (unit_vectors.shape[1], _CODE_BITS)
        )
        codes[:, tree_idx] = (unit_vectors @ hyperplanes > 0) @ (
            1 << np.arange(_CODE_BITS)
        ) | tree_idx << _CODE_BITS
    return nodes.append_column(
        "codes",
        pa.ListArray.from_arrays(
            np.arange(len(unit_vectors) + 1) * trees, codes.ravel()
        ),
    )


def _compare_within_leaves(
    descent: NNDescentConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Split rows sorted by code into leaves and select candidates within each leaf.

    Each range is split at its first differing bit, or in half if all of its codes are equal.
    """
    codes = rows["code"].to_numpy()
    leaf_offsets = [0]
    stack = [(0, len(rows))]
    while stack:
        start, end = stack.pop()
        split_bit = int(codes[start] ^ codes[end - 1]).bit_length() - 1
        if end - start <= descent.leaf_rows and split_bit < _CODE_BITS:
            leaf_offsets.append(end)
        else:
            split_idx = (
                np.searchsorted(codes, codes[end - 1] >> split_bit << split_bit)
                if split_bit >= 0
                else (start + end) // 2
            )
            stack += [(split_idx, end), (start, split_idx)]
    cutoffs = np.full(len(rows), -np.inf)
    is_new = np.ones(len(rows), bool)
    return _select_candidates(
        descent, descent.seed_sizes, rows, np.array(leaf_offsets), cutoffs, is_new
    )


def _compare_neighbours(
    descent: NNDescentConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    cutoffs = rows["bar"].fill_null(-np.inf).to_numpy()
    is_new = rows["is_new"].to_numpy(zero_copy_only=False)
    return _select_candidates(
        descent, descent.list_sizes, rows, offsets, cutoffs, is_new
    )


def _select_candidates(
    descent: NNDescentConfig,
    limits: list[int],
    rows: pa.RecordBatch,
    offsets: np.ndarray,
    cutoffs: np.ndarray,
    is_new: np.ndarray,
) -> pa.RecordBatch:
    """Select each row's nearest neighbours within its group that exceed its similarity cutoff.

    Only pairs with at least one new member are considered. ``limits`` gives the maximum number of candidates per row,
    indexed by the number of links among them.
    """
    ids = rows["vec_id"].to_numpy()
    unit_vectors = normalize_vectors(rows["vector"])
    group_sizes = np.diff(offsets)
    candidates = [(ids[:0], ids[:0], np.empty(0, np.float32))]
    for size in np.unique(group_sizes):
        members = offsets[:-1][group_sizes == size, None] + np.arange(size)
        cosine = (unit_vectors[members] @ unit_vectors[members].mT).astype(np.float32)
        cosine[
            np.eye(size, dtype=bool)
            | ~(is_new[members][:, :, None] | is_new[members][:, None, :])
        ] = -np.inf
        top_indices = np.argsort(-cosine)[:, :, : descent.max_neighbours]
        top_cosines = np.take_along_axis(cosine, top_indices, axis=2)
        row_limits = np.array(limits)[
            (top_cosines >= descent.threshold).sum(axis=2, keepdims=True)
        ]
        group, member, _ = selected = np.nonzero(
            (np.arange(top_cosines.shape[2]) < row_limits)
            & (top_cosines > cutoffs[members][:, :, None])
        )
        candidates.append(
            (
                ids[members[group, member]],
                ids[members[group, top_indices[selected]]],
                top_cosines[selected],
            )
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*candidates)],
        names=["vec_id", "other", "cosine"],
    )


def _count_exact_links(
    descent: NNDescentConfig, sample: pa.Table, nodes: pa.Table
) -> pa.Table:
    is_not_self = sample["vec_id"].to_numpy()[:, None] != nodes["vec_id"].to_numpy()
    link_counts = (
        (cosine_matrix(sample, nodes) >= descent.threshold) & is_not_self
    ).sum(axis=1)
    return pa.table({"vec_id": sample["vec_id"], "links": link_counts})
