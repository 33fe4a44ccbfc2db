"""Exact Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The join traverses pairs of trie nodes, counts one error for each level at which they take different branches,
and prunes a pair when its errors exceed the budget.

Allowing the full budget at the root would prune almost nothing in the upper levels, so the bits are split into a ring
of ``max_distance + 1`` blocks. By the cycle lemma, any two fingerprints within ``max_distance`` have a starting block
such that the first j blocks differ in fewer than j bits, for every j. There is one trie per starting block, and its
budget starts at 0 and grows by 1 per block.

Spark traverses the upper levels until each node pair fits in a task, regardless of skew in the fingerprints.
Tasks traverse the remaining levels on sorted arrays, where a node is a range of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.llm.arrays import lengths_to_offsets
from meteospark.llm.tasks import map_groups
from meteospark.scaling.components import union_components
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

FINGERPRINT_BITS = 64

_NODE_PAIR_KEYS = ("trie", "low", "high")
_LEVELS_PER_SHUFFLE = 4
_PAIR_BATCH_SIZE = 1 << 15


def find_spanning_links(
    leaves: DataFrame, max_distance: int, max_leaves_per_task: int = 1 << 16
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct values of ``fingerprint``.

    The edges form the same connected components as the full set of pairs within ``max_distance``. Each task returns
    a spanning forest of its matches to avoid emitting every pair in a dense cluster. ``max_leaves_per_task`` limits
    the fingerprints under a node pair that one task traverses; it does not affect the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or max_leaves_per_task < 2:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, and task_leaves at least 2"
        )
    budgets = compute_error_budgets(max_distance)
    keys = F.array(
        *(
            _rotate_left(F.col("fingerprint"), budgets.index(block))
            for block in range(max_distance + 1)
        )
    )
    depth = budgets.count(0)
    rows = leaves.select("fingerprint", F.posexplode(keys).alias("trie", "key"))
    rows = rows.withColumns({"low": _node_prefix(depth), "high": _node_prefix(depth)})

    small_pair_dfs = []
    while True:
        rows = rows.withColumn("is_high", _node_prefix(depth) != F.col("low"))
        pair_sizes = rows.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("size"), F.count_if("is_high").alias("highs")
        )
        large_pairs = materialize(
            pair_sizes.filter(F.col("size") > max_leaves_per_task)
        )
        if large_pairs.isEmpty():
            break
        small_pair_dfs.append(
            lookup_join(rows, large_pairs, *_NODE_PAIR_KEYS, how="left_anti")
        )
        pairs_to_split = large_pairs.filter(
            "low = high OR highs BETWEEN 1 AND size - 1"
        )
        next_depth = min(depth + _LEVELS_PER_SHUFFLE, FINGERPRINT_BITS)
        rows = _descend(
            lookup_join(rows, pairs_to_split, *_NODE_PAIR_KEYS, how="left_semi"),
            next_depth,
            next_depth - depth,
            budgets[next_depth - 1],
        )
        rows, depth = materialize(rows), next_depth
    return map_groups(
        reduce(DataFrame.unionByName, small_pair_dfs, rows),
        _NODE_PAIR_KEYS,
        partial(_build_spanning_forest, budgets),
        "a long, b long",
    )


def compute_error_budgets(max_distance: int) -> list[int]:
    """Return the cumulative error budget per level, which equals the index of the block containing that level's bit.

    Block sizes vary. Boundaries are rounded down, so no j consecutive blocks of the ring are shorter than the first j.
    """
    return [
        ((level + 1) * (max_distance + 1) - 1) // FINGERPRINT_BITS
        for level in range(FINGERPRINT_BITS)
    ]


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        F.shiftleft(bits, shift).bitwiseOR(
            F.shiftrightunsigned(bits, FINGERPRINT_BITS - shift)
        )
        if shift
        else bits
    )


def _node_prefix(depth: int) -> Column:
    """Return the prefix that identifies a key's ancestor node at ``depth``: the key with all lower bits cleared."""
    return F.col("key").bitwiseAND(F.lit(-1 << (FINGERPRINT_BITS - depth)))


def _descend(rows: DataFrame, depth: int, levels: int, budget: int) -> DataFrame:
    """Expand each leaf's node pair into the descendant pairs at ``depth`` that contain it and are within budget."""
    branches = F.array(
        *(
            F.shiftleft(F.lit(branch).cast("long"), FINGERPRINT_BITS - depth)
            for branch in range(2**levels)
        )
    )
    other_ancestor = F.when(F.col("is_high"), F.col("low")).otherwise(F.col("high"))
    node = _node_prefix(depth)
    other_node = other_ancestor.bitwiseOR(F.col("branch"))
    candidates = rows.withColumn("branch", F.explode(branches)).filter(
        F.bit_count(node.bitwiseXOR(other_node)) <= budget
    )
    low = F.least(node, other_node).alias("low")
    high = F.greatest(node, other_node).alias("high")
    return candidates.select("fingerprint", "trie", "key", low, high)


def _build_spanning_forest(
    budgets: list[int], rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Traverse all node pairs in a batch together and return a spanning forest of the matching fingerprints."""
    keys = rows["key"].to_numpy().view(np.uint64)
    is_high = rows["is_high"].to_numpy(zero_copy_only=False)
    starts, ends = offsets[:-1], offsets[1:]
    order = np.lexsort((keys, is_high, np.repeat(starts, ends - starts)))
    splits = ends - np.diff(lengths_to_offsets(is_high)[offsets])
    is_self_pair = rows["low"].to_numpy()[starts] == rows["high"].to_numpy()[starts]
    pairs = np.stack(
        [
            starts,
            splits,
            np.where(is_self_pair, starts, splits),
            ends,
            np.zeros_like(starts),
        ]
    )

    fingerprints, leaf_ids = np.unique(
        rows["fingerprint"].to_numpy()[order], return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for a, b in _iter_close_row_pairs(keys[order], pairs.astype(np.int32), budgets):
        roots = union_components(roots, leaf_ids[a], leaf_ids[b])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
    )


def _iter_close_row_pairs(
    keys: np.ndarray, pairs: np.ndarray, budgets: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching keys under node pairs, each given as two row ranges and an error count.

    The traversal is depth-first over bounded batches of pairs, so memory use does not grow with the number of matches.
    """

    @cache
    def bit_prefix_sums(level: int) -> np.ndarray:
        return lengths_to_offsets(
            keys >> np.uint64(FINGERPRINT_BITS - 1 - level) & np.uint64(1)
        ).astype(np.int32)

    def find_split(level: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - (bit_prefix_sums(level)[end] - bit_prefix_sums(level)[start])

    stack = [(0, pairs)]
    while stack:
        level, pairs = stack.pop()
        # Nodes with a single leaf do not branch further, so compare their full keys directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budgets[-1])
        yield a[is_match], b[is_match]
        if level == FINGERPRINT_BITS:
            continue

        a, a_end, b, b_end, errors = pairs[:, ~is_leaf_pair]
        a_split = find_split(level, a, a_end)
        b_split = find_split(level, b, b_end)
        has_budget = errors < budgets[level]
        branches = [
            np.stack([a, a_split, b, b_split, errors]),
            np.stack([a_split, a_end, b_split, b_end, errors]),
            np.stack([a, a_split, b_split, b_end, errors + 1])[:, has_budget],
            np.stack([a_split, a_end, b, b_split, errors + 1])[
                :, has_budget & (a != b)
            ],
        ]
        children = np.concatenate(branches, axis=1)
        children = children[
            :, (children[0] < children[1]) & (children[2] < children[3])
        ]
        for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((level + 1, children[:, start : start + _PAIR_BATCH_SIZE]))
