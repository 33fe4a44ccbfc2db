"""SCD Type 2 history of city attributes, whose earlier values the dimension upsert overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.scaling.ordering import sort_into_slices
from meteospark.schemas import CITY_ATTRIBUTE_COLUMNS
from meteospark.session import materialize


def city_history(landing: DataFrame) -> DataFrame:
    """Return one version per run of a city's landing rows with the same name, country and coordinates.

    Runs follow ingestion order. A city may span many slices of the sorted table, so runs are detected per slice.
    Only a slice's first and last runs, which may continue in an adjacent slice, go through a per-city window.
    """
    attributes_sql = f"struct({', '.join(CITY_ATTRIBUTE_COLUMNS)}) AS labels"
    records = (
        landing.filter("city_id IS NOT NULL")
        .selectExpr("city_id", "ingest_seq", "polled_at", attributes_sql)
        .distinct()
    )
    runs = materialize(
        _runs_within_slices(sort_into_slices(records, "city_id", "ingest_seq"))
    )

    is_boundary_run = F.expr("run = 1 OR valid_to IS NULL")
    boundary_runs = _assign_boundary_versions(runs.filter(is_boundary_run))
    merged_runs = boundary_runs.groupBy("city_id", "version", "labels").agg(
        F.min_by("valid_from", "slice").alias("valid_from"),
        F.max_by("valid_to", "slice").alias("valid_to"),
        F.sum("readings").alias("readings"),
    )
    interior_runs = (
        runs.filter(~is_boundary_run)
        .join(
            boundary_runs.filter("run = 1").select("city_id", "slice", "version"),
            ["city_id", "slice"],
        )
        .withColumn("version", F.expr("version + run - 1"))
    )
    return merged_runs.unionByName(interior_runs.drop("slice", "run")).selectExpr(
        "city_id",
        "int(version) AS version",
        "labels.*",
        "valid_from",
        "valid_to",
        "readings",
    )


def _runs_within_slices(slices: DataFrame) -> DataFrame:
    """Return the runs per city and slice, numbered from 1; the last run has a null ``valid_to``."""
    slice_window = Window.partitionBy("city_id", "slice")
    ordered_window = slice_window.orderBy("slice_row")
    run_starts = slices.withColumns(
        {
            "previous": F.lag("labels").over(ordered_window),
            "end_row": F.max("slice_row").over(slice_window) + 1,
        }
    ).filter("NOT labels <=> previous")
    return run_starts.select(
        "city_id",
        "slice",
        "labels",
        F.row_number().over(ordered_window).alias("run"),
        F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead("slice_row").over(ordered_window), "end_row")
            - F.col("slice_row")
        ).alias("readings"),
    )


def _assign_boundary_versions(boundary_runs: DataFrame) -> DataFrame:
    """Assign versions to the runs at slice boundaries; a run continuing from the previous slice keeps its version."""
    city_window = Window.partitionBy("city_id").orderBy("slice", "run")
    attributes_changed = ~F.col("labels").eqNullSafe(F.lag("labels").over(city_window))
    return boundary_runs.withColumns(
        {
            "step": F.when(F.col("run") == 1, attributes_changed.cast("int")).otherwise(
                F.col("run") - 1
            ),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(city_window)),
        }
    ).withColumn("version", F.sum("step").over(city_window))
