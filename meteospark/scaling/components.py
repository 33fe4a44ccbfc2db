"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each iteration hashes every node and merges it into the lowest-hash node reachable within a batch of edges.
The graph shrinks by a constant factor in expectation, so even a long path needs only a logarithmic number of
iterations. Tasks process one Arrow batch at a time and never collect a whole component or adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize, scratch_scope, register_module_by_value

register_module_by_value(__name__)


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` ID that two rows share if and only if a path of edges ``(a, b)`` connects their nodes.

    Node IDs may be ``bigint`` or any type with a unique string representation.
    """
    node_type = "bigint" if dict(df.dtypes)[node_col] == "bigint" else "string"
    df = df.withColumn("component", F.col(node_col).cast(node_type))
    with scratch_scope() as persist_result:
        mappings = []
        edges = _canonicalize_edges(
            edges.select(F.col("a").cast(node_type), F.col("b").cast(node_type))
        )
        while not edges.isEmpty():
            mappings.append(
                materialize(_choose_leaders(edges, node_type, seed=len(mappings)))
            )
            edges = _canonicalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        if not mappings:
            return df
        leaders = mappings.pop()
        while len(mappings) > 1:
            leaders = materialize(
                _replace_with_leaders(mappings.pop(), "leader", leaders)
            )
        leaders = persist_result(
            _replace_with_leaders(mappings[0], "leader", leaders)
            if mappings
            else leaders
        )
    return _replace_with_leaders(df, "component", leaders)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges ``(a, b)`` into a union-find forest.

    Both ``roots`` and the result map each node index to the lowest index in its component.
    """
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, node_type: str, seed: int) -> DataFrame:
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS draw_a", f"xxhash64({seed}, b) AS draw_b"
    )
    candidates = hashed_edges.mapInArrow(
        _propose_local_leaders, f"member {node_type}, offer {node_type}, draw bigint"
    )
    return candidates.groupBy("member").agg(
        F.min(F.struct("draw", "offer"))["offer"].alias("leader")
    )


def _propose_local_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate leader: the lowest-hash node connected to it within the batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate([batch["draw_a"], batch["draw_b"]])
        order = np.argsort(hashes)
        roots = union_components(
            np.arange(len(order)), *np.argsort(order)[node_indices].reshape(2, -1)
        )
        members = endpoints.dictionary.take(order)
        yield pa.record_batch(
            {
                "member": members,
                "offer": members.take(roots),
                "draw": hashes[order][roots],
            }
        )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup_join(
        df,
        leaders.selectExpr(f"member AS {column}", "leader AS followed"),
        column,
        how="left",
    )
    return joined.withColumn(column, F.coalesce("followed", column)).drop("followed")
