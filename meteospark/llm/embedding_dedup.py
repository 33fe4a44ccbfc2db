"""Near-duplicate detection for embeddings, using connected components of a thresholded nearest-neighbour graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.crowds import count_dense_links
from meteospark.llm.nn_descent import (
    NNDescentConfig,
    symmetrize_edges,
    build_neighbour_graph,
)
from meteospark.llm.vectors import prepare_vectors
from meteospark.scaling.components import with_component
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize


def find_duplicate_groups(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each id.

    Two vectors are linked if their double-precision cosine similarity is at least the threshold. The search is
    approximate: it has no false positives, and ``audited_recall`` reports the fraction of true links found.
    ``component_id`` is the lowest id in the connected component, and only that vector is marked ``kept``.

    Identical vectors are deduplicated before the search and are always linked. Links among vectors that overflow
    their neighbour lists are counted exactly, so counts are never capped.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Shorter vectors are
    treated as zero-padded. Duplicate ids count once, rows with a null id and extra columns are ignored, and empty
    input returns no rows.
    """
    is_nonzero = F.exists("vector", lambda value: value != 0)
    rows = materialize(
        prepare_vectors(embeddings).withColumn(
            "vector", F.when(is_nonzero, F.col("vector"))
        )
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    nodes = materialize(
        valid_rows.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
    )
    edges, recall = build_neighbour_graph(nodes, config)

    nodes = materialize(_assign_components(nodes, edges, config.threshold))
    component_ids = nodes.groupBy("component").agg(
        F.min("vec_id").alias("component_id")
    )
    grouped = lookup_join(
        valid_rows,
        lookup_join(nodes, component_ids, "component").select(
            "vector", "n_links", "component_id"
        ),
        "vector",
    )
    invalid_rows = rows.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result_columns = {
        "kept": F.col("vec_id") == F.col("component_id"),
        "audited_recall": F.lit(recall),
    }
    return (
        grouped.select(*invalid_rows.columns)
        .union(invalid_rows)
        .withColumns(result_columns)
    )


def _assign_components(
    nodes: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Add ``component`` and ``n_links`` to the deduplicated vectors."""
    dense_flags = edges.groupBy("vec_id").agg(F.some("is_crowded").alias("is_crowded"))
    nodes = lookup_join(nodes, dense_flags, "vec_id", how="left").fillna(
        {"is_crowded": False}
    )
    nodes = materialize(
        with_component(nodes, "vec_id", edges.selectExpr("vec_id AS a", "other AS b"))
    )

    neighbours = nodes.selectExpr(
        "vec_id AS other", "copies AS reached", "is_crowded AS other_is_crowded"
    )
    pairs = lookup_join(
        lookup_join(symmetrize_edges(edges), neighbours, "other"),
        nodes.select("vec_id", "is_crowded"),
        "vec_id",
    )
    link_counts = pairs.filter("NOT (is_crowded AND other_is_crowded)").select(
        "vec_id", "reached"
    )
    link_counts = link_counts.union(
        nodes.filter("NOT is_crowded").select("vec_id", "copies")
    )

    dense_nodes = nodes.filter("is_crowded").drop("is_crowded")
    if not dense_nodes.isEmpty():
        dense_counts = materialize(count_dense_links(dense_nodes, threshold))
        link_counts = link_counts.union(dense_counts.select("vec_id", "reached"))
        nodes = with_component(
            nodes,
            "component",
            dense_counts.selectExpr("component AS a", "other_component AS b"),
        )
    return lookup_join(
        nodes,
        link_counts.groupBy("vec_id").agg((F.sum("reached") - 1).alias("n_links")),
        "vec_id",
    )
