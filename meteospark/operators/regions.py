"""Spatial analyses based on the distance between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.geo import has_valid_coordinates
from meteospark.functions.numbers import is_finite_above
from meteospark.operators.extremes import SPIKE_THRESHOLD
from meteospark.operators.selection import filter_valid_readings, filter_valid_time
from meteospark.scaling.components import with_component
from meteospark.scaling.joins import lookup_join
from meteospark.scaling.nearest import nearest_neighbours
from meteospark.scaling.proximity import find_linked_cubes, with_cube
from meteospark.session import materialize


def nearby_city_groups(cities: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Return the lowest id and size of each city's connected component, linking cities within ``radius_km``."""
    points = with_cube(_filter_geolocated_cities(cities), radius_km).withColumn(
        "layer", F.lit(0)
    )
    edges = find_linked_cubes(points, radius_km)
    members = materialize(
        with_component(points, "cube", edges).select("city_id", "component")
    )
    groups = members.groupBy("component").agg(
        F.min("city_id").alias("group_id"), F.count("*").alias("group_size")
    )
    singletons = cities.filter(~has_valid_coordinates()).selectExpr(
        "city_id", "city_id AS group_id", "1L AS group_size"
    )
    return (
        lookup_join(members, materialize(groups), "component")
        .drop("component")
        .unionByName(singletons)
    )


def heat_events(
    wide: DataFrame,
    cities: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    radius_km: float = 25.0,
) -> DataFrame:
    """Return one row per heat event, linking hot days in the same or nearby cities on the same or consecutive dates.

    Each graph node is an (area, date) pair, where an area is a proximity grid cube or a city without coordinates.
    """
    hot_days = materialize(
        filter_valid_time(wide)
        .filter(is_finite_above(F.col("temperature"), threshold))
        .groupBy("city_id", F.expr("date(observation_time) AS day"))
        .agg(F.max("temperature").alias("peak"))
        .join(
            with_cube(_filter_geolocated_cities(cities), radius_km), "city_id", "left"
        )
        .selectExpr(
            "*",
            "struct(day, cube, IF(cube IS NULL, city_id, NULL) AS lone_city) AS node",
        )
    )
    return (
        with_component(hot_days, "node", _build_heat_event_edges(hot_days, radius_km))
        .groupBy("component", "city_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            F.max("peak").alias("peak"),
        )
        .groupBy("component")
        .agg(
            F.min("first_day").alias("first_day"),
            F.expr("min(struct(first_day, city_id)).city_id AS first_city_id"),
            F.max("last_day").alias("last_day"),
            F.count("*").alias("city_count"),
            F.sum("days").alias("hot_days"),
            F.max("peak").alias("peak_temperature"),
        )
        .drop("component")
    )


def neighbour_bias(
    wide: DataFrame,
    cities: DataFrame,
    neighbours: int = 5,
    radius_km: float = 50.0,
    min_neighbours: int = 2,
) -> DataFrame:
    """Average each geolocated city's temperature minus its nearest neighbours' median over their shared hours.

    Hourly values are shuffled as one array per city and day. The join key is (neighbour, day), which avoids skew when
    one city is a neighbour of many others.
    """
    geolocated = _filter_geolocated_cities(cities)
    pairs = materialize(
        nearest_neighbours(geolocated, "city_id", neighbours, radius_km)
    )
    city_days = materialize(_hourly_mean_temperatures(wide))
    neighbour_temps = [f"get(nearby, {i})[hour]" for i in range(neighbours)]
    biases = (
        city_days.join(pairs, "city_id")
        .join(
            city_days.selectExpr("city_id AS neighbour", "day", "hourly AS nearby"),
            ["neighbour", "day"],
        )
        .groupBy("city_id", "day")
        .agg(
            F.first("hourly").alias("hourly"), F.collect_list("nearby").alias("nearby")
        )
        .selectExpr("city_id", "nearby", "posexplode(hourly) AS (hour, own)")
        .withColumn(
            "known",
            F.expr(
                " + ".join(f"int({value} IS NOT NULL)" for value in neighbour_temps)
            ),
        )
        .filter(f"own IS NOT NULL AND known >= {min_neighbours}")
        .withColumn(
            "sorted", F.expr(f"sort_array(array({', '.join(neighbour_temps)}), false)")
        )
        .withColumn(
            "median", F.expr("(sorted[(known - 1) DIV 2] + sorted[known DIV 2]) / 2")
        )
        .groupBy("city_id")
        .agg(F.count("*").alias("hours"), F.expr("avg(own - median) AS bias"))
    )
    return (
        geolocated.join(pairs.groupBy("city_id").count(), "city_id", "left")
        .join(biases, "city_id", "left")
        .selectExpr(
            "city_id",
            "int(coalesce(count, 0)) AS neighbours",
            "coalesce(hours, 0) AS hours",
            "bias",
        )
    )


def _filter_geolocated_cities(cities: DataFrame) -> DataFrame:
    return cities.filter(has_valid_coordinates()).select(
        "city_id", "latitude", "longitude"
    )


def _hourly_mean_temperatures(wide: DataFrame) -> DataFrame:
    """Return an array of 24 hourly mean temperatures per city and day, with null for hours without readings."""
    means = ", ".join(
        f"avg(temperature) FILTER (WHERE hour = {hour})" for hour in range(24)
    )
    readings = filter_valid_readings(wide).selectExpr(
        "*", "date(observation_time) AS day", "hour(observation_time) AS hour"
    )
    return readings.groupBy("city_id", "day").agg(F.expr(f"array({means}) AS hourly"))


def _build_heat_event_edges(hot_days: DataFrame, radius_km: float) -> DataFrame:
    """Link each hot day to the same area on the next date, and include it in the proximity search on both dates."""
    next_day_edges = hot_days.selectExpr(
        "node AS a", "struct(date_add(day, 1) AS day, cube, node.lone_city) AS b"
    )
    points = hot_days.filter("cube IS NOT NULL").selectExpr(
        "*", "explode(array(day, date_add(day, 1))) AS layer"
    )
    endpoints = (
        f"struct(layer AS day, {name} AS cube, bigint(NULL) AS lone_city) AS {name}"
        for name in "ab"
    )
    return next_day_edges.unionByName(
        find_linked_cubes(points, radius_km).selectExpr(*endpoints)
    )
