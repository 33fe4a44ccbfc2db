"""Compare the skew-resistant primitives with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from meteospark.operators.clipping import clipped_avg_temperature
from meteospark.operators.history import city_history
from meteospark.operators.regions import nearby_city_groups
from meteospark.scaling.components import with_component
from meteospark.scaling.histograms import Histogram
from meteospark.scaling.nearest import nearest_neighbours
from meteospark.scaling.ordering import sort_into_slices, with_position
from meteospark.scaling.quantiles import exact_quantiles
from meteospark.schemas import BIGINT, CITIES_SCHEMA, DOUBLE, STRING, schema_of
from tests.builders import landing, table, sorted_values, values, wide

DEGREES_PER_KM = 180 / (np.pi * 6371)


def make_quantile_samples():
    """Return samples covering histogram edge cases: high precision, one narrow bin, overflow bins and heavy tails."""
    rng = np.random.default_rng(0)
    return {
        "one": [3.5],
        "equal": [20.1] * 9,
        "normal": rng.normal(20, 5, 3000),
        "narrow": 20 + rng.standard_t(2, 3000) * 1e-7,
        "beyond": rng.standard_cauchy(500) * 1e6,
        "tails": rng.standard_cauchy(3000).round(2),
    }


def test_quantiles_are_exact():
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "most": 1.0}
    df = table(
        schema_of(key=STRING, x=DOUBLE),
        (
            {"key": key, "x": x}
            for key, xs in make_quantile_samples().items()
            for x in xs
        ),
    )
    actual = {
        key: stats
        for key, *stats in values(exact_quantiles(df, ["key"], "x", probabilities))
    }
    assert actual == {
        key: pytest.approx(
            [len(xs), *np.quantile(xs, list(probabilities.values()))], rel=1e-14
        )
        for key, xs in make_quantile_samples().items()
    }


def test_histogram_moments_match_numpy():
    points = np.sort(make_quantile_samples()["normal"])
    hist = Histogram(
        points, points, np.arange(len(points)) % 3 + 1, points, np.zeros(len(points))
    )
    assert hist.moments() == pytest.approx(
        (points.repeat(hist.size).mean(), points.repeat(hist.size).std())
    )


def test_sigma_clipping_matches_reference_implementation():
    df = wide(
        *(
            {"city_name": key, "temperature": x}
            for key, xs in make_quantile_samples().items()
            for x in xs
        )
    )
    expected = {}
    for key, xs in make_quantile_samples().items():
        inliers, iterations = np.array(xs), 0
        while not (
            in_bounds := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
        ).all():
            inliers = inliers[in_bounds]
            iterations = iterations + 1
        expected[key] = pytest.approx(
            [len(inliers), len(xs) - len(inliers), iterations, inliers.mean()],
            rel=1e-10,
        )
    assert {
        key: stats for key, *stats in values(clipped_avg_temperature(df))
    } == expected


def test_positions_are_consecutive_with_skewed_sort_key(spark):
    df = spark.range(0, 1000, numPartitions=20).selectExpr(
        "IF(id % 4 = 0, id, 500) AS x"
    )
    numbered_df = with_position(df, "x")
    assert values(numbered_df) == list(enumerate(sorted(values(df, "x")), start=1))
    assert (
        max(
            values(
                numbered_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 250
    )


def test_skewed_key_spans_multiple_slices(spark):
    df = spark.range(900).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    assert (
        len(set(values(sort_into_slices(df, "key", "id").filter("key = -1"), "slice")))
        >= 3
    )


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_city_history_merges_runs_across_slices(configure, slices):
    configure({"spark.sql.shuffle.partitions": slices})
    runs = [("A", 40), ("B", 1), ("A", 1), (None, 2), ("B", 55), ("A", 1)]
    df = landing(*({"city_name": name} for name, length in runs for _ in range(length)))
    actual = sorted_values(
        city_history(df.union(df)), "version", "city_name", "readings"
    )
    assert actual == [(version, *run) for version, run in enumerate(runs, start=1)]


def reference_components(nodes, edges):
    neighbours = defaultdict(set)
    components = set()
    visited = set()
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        if node not in visited:
            component, frontier = set(), {node}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(neighbours[member] for member in frontier))
                    - component
                )
            visited |= component
            components.add(frozenset(component))
    return components


def to_cluster_sets(assignments):
    clusters = defaultdict(set)
    for member, cluster_id in assignments:
        clusters[cluster_id].add(member)
    return set(map(frozenset, clusters.values()))


def test_finds_connected_components_across_small_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(300)]
    star = [(400, node) for node in range(401, 600)]
    edges = (
        chain
        + star
        + [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]
    )
    edges_df = table(
        schema_of(a=BIGINT, b=BIGINT),
        ({"a": a, "b": b} for a, b in rng.sample(edges, len(edges))),
    )
    components_df = with_component(spark.range(900), "id", edges_df)
    assert to_cluster_sets(
        values(components_df, "id", "component")
    ) == reference_components(range(900), edges)


def make_dense_locations():
    """Return clusters, lines and a ring around the 10 km threshold, plus polar, antimeridian and duplicate points."""
    rng = np.random.default_rng(1)
    lon_offsets = np.linspace(0, 8 * DEGREES_PER_KM, 150)
    angles = np.linspace(0, 6, 200)
    return np.concatenate(
        [
            *(
                rng.normal(
                    [45 + km * DEGREES_PER_KM, 9], 0.3 * DEGREES_PER_KM, (150, 2)
                )
                for km in (0, 11, 24)
            ),
            *(
                np.column_stack(
                    [np.full(150, 30 + km * DEGREES_PER_KM), 50 + lon_offsets]
                )
                for km in (0, 9.999, 20.0)
            ),
            np.column_stack(
                [
                    90 - rng.uniform(0, 40 * DEGREES_PER_KM, 60),
                    rng.uniform(-180, 180, 60),
                ]
            ),
            np.column_stack(
                [
                    rng.uniform(-0.3, 0.3, 60),
                    (rng.uniform(179.7, 180.3, 60) + 180) % 360 - 180,
                ]
            ),
            rng.normal([0, 100], 1e-4 * DEGREES_PER_KM, (200, 2)),
            [0, 100]
            + 10.002
            * DEGREES_PER_KM
            * np.column_stack([np.sin(angles), np.cos(angles)]),
            np.full((80, 2), -20.0),
            rng.normal(-20, 20 * DEGREES_PER_KM, (30, 2)),
            rng.uniform(-60, 60, (30, 2)),
        ]
    )


def pairwise_distances_km(coords):
    latitude, longitude = np.radians(coords).T
    lon_term = (
        np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin(np.subtract.outer(longitude, longitude) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.sin(np.subtract.outer(latitude, latitude) / 2) ** 2 + lon_term)
        )
    )


def make_cities_df(coords):
    return table(
        CITIES_SCHEMA,
        (
            {"city_id": i, "latitude": lat, "longitude": lon}
            for i, (lat, lon) in enumerate(coords)
        ),
    )


def test_nearby_city_groups_match_brute_force():
    coords = make_dense_locations()
    expected = reference_components(
        range(len(coords)), np.argwhere(pairwise_distances_km(coords) <= 10).tolist()
    )
    assert sorted_values(nearby_city_groups(make_cities_df(coords))) == sorted(
        (member, min(group), len(group)) for group in expected for member in group
    )


def test_nearest_neighbours_match_brute_force():
    coords = make_dense_locations()
    expected = []
    for city, distances in enumerate(pairwise_distances_km(coords).round(9)):
        nearest = [
            other
            for other in np.argsort(distances, kind="stable")[:6]
            if other != city and distances[other] <= 50
        ]
        expected += [(city, other) for other in nearest[:5]]
    assert sorted_values(
        nearest_neighbours(make_cities_df(coords), "city_id", 5, 50.0)
    ) == sorted(expected)
