"""Build the date-range report and the dashboard datasets, each with only a few scans of the wide table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import is_finite
from meteospark.functions.text import format_fixed_point, sentence
from meteospark.functions.times import precise_time_text, time_text
from meteospark.operators import charts, extremes
from meteospark.operators.display import sort_for_display
from meteospark.operators.distributions import box_stats
from meteospark.operators.payloads import flatten_responses
from meteospark.operators.selection import DateRange, filter_by_date_range
from meteospark.operators.star import to_records
from meteospark.operators.tallies import PartialAggregates, metrics_by_latest_name
from meteospark.schemas import require_columns

REPORT_COLUMNS = (
    "ingest_seq",
    "observation_time",
    "city_name",
    "weather_condition",
    "temperature",
    "temp_min",
    "temp_max",
    "humidity",
    "wind_speed",
    "rain",
    "clouds",
)

# Messages shown when the table, the date range or an individual analysis has no rows.
EMPTY_TABLE_NOTICE = "No data available to analyze."
EMPTY_RANGE_NOTICE = "No data available for the selected date range"
OTHER_NOTICE = "No valid data to display for this analysis."
NOTICES = {
    "distinct_conditions": "No distinct weather conditions found for the selected date range",
    "most_common_condition": "No weather conditions found for the selected date range",
    "highest_temp_variation": "No daily temperature variation found for the selected date range",
    "windiest_observation": "No valid wind speed data available.",
    "metrics_comparison": "No weather metrics available for the given period.",
    "rainy_days": EMPTY_RANGE_NOTICE,
    "temperature_spikes": "No temperature spikes found above 40 degrees.",
    "avg_cloud_coverage": "No cloud coverage data found.",
}


class Results(Mapping[str, DataFrame]):
    """A mapping of one run's result names to DataFrames, each sorted for display."""

    def __init__(
        self,
        to_long_format: Callable[[int, str, DataFrame], DataFrame],
        **tables: DataFrame,
    ) -> None:
        self._long_form = to_long_format
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return sort_for_display(self._tables[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def as_one_table(self) -> DataFrame:
        """Union all results into an unsorted long-format DataFrame with one row per value."""
        long_dfs = (
            self._long_form(number, *result)
            for number, result in enumerate(self._tables.items(), start=1)
        )
        return reduce(DataFrame.unionByName, long_dfs)

    def row_counts(self) -> DataFrame:
        """Return each result's 1-based index (``section``), name (``analysis``) and row count (``result_rows``)."""
        count_dfs = (
            table.selectExpr(
                f"{number} AS section",
                f"'{name}' AS analysis",
                "count(*) AS result_rows",
            )
            for number, (name, table) in enumerate(self._tables.items(), start=1)
        )
        return reduce(DataFrame.unionByName, count_dfs)


class Report(Results):
    """Analysis results for a date range, with notices that explain empty results."""

    def __init__(
        self, wide: DataFrame, aggregates: PartialAggregates, **tables: DataFrame
    ) -> None:
        super().__init__(_report_section, **tables)
        self._wide, self._tallies = wide, aggregates

    def notices(self) -> DataFrame:
        """Return the row counts with a user-facing ``notice`` for each empty analysis."""
        if self._tallies.rows.isEmpty():
            messages = [
                EMPTY_TABLE_NOTICE if self._wide.isEmpty() else EMPTY_RANGE_NOTICE
            ] * len(self)
        else:
            messages = [NOTICES.get(name, OTHER_NOTICE) for name in self]
        notice = F.when(
            F.col("result_rows") == 0, F.element_at(F.lit(messages), F.col("section"))
        )
        return self.row_counts().withColumn("notice", notice)


def analysis_report(
    wide: DataFrame,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
) -> Report:
    """Return the twelve analyses for a date range by name, in report order. ``end`` defaults to the day after ``today``.

    The range is scanned twice: once for the partial aggregates and once for the few rows with spikes or maxima.
    """
    require_columns(wide.columns, REPORT_COLUMNS)
    filtered_df = filter_by_date_range(wide, DateRange.with_defaults(start, end, today))
    aggregates = PartialAggregates.of(filtered_df).compacted()
    extremes_df = extremes.materialize_extremes_and_spikes(
        filtered_df, *aggregates.peaks()
    )
    return Report(
        wide,
        aggregates,
        distinct_conditions=aggregates.distinct_conditions(),
        most_common_condition=aggregates.most_common_condition(),
        avg_temperature=aggregates.avg_temperature(),
        hottest_observation=extremes.hottest_observation(extremes_df),
        highest_temp_variation=aggregates.highest_temp_variation(),
        windiest_observation=extremes.windiest_observation(extremes_df),
        metrics_comparison=aggregates.metrics_comparison(),
        rainy_days=aggregates.rainy_days(),
        max_wind_per_city=aggregates.max_wind_per_city(),
        day_night_temperature=aggregates.day_night_temperature(),
        temperature_spikes=extremes.temperature_spikes(extremes_df),
        avg_cloud_coverage=aggregates.avg_cloud_coverage(),
    )


def chart_datasets(wide: DataFrame) -> Results:
    """Return the six dashboard chart datasets by name, computed over the full table."""
    aggregates = PartialAggregates.of(wide).compacted()
    return Results(
        _chart_rows,
        avg_temperature=aggregates.avg_temperature(),
        condition_distribution=aggregates.condition_distribution(),
        max_wind_per_city=aggregates.max_wind_per_city(),
        temperature_trend=charts.temperature_trend(wide),
        metrics_matrix=charts.metrics_matrix(aggregates.metrics_comparison()),
        temperature_box_stats=box_stats(wide),
    )


def chart_labels(wide: DataFrame) -> DataFrame:
    """Return the finite values and formatted labels for the dashboard's bars, pie slices and heat map cells."""
    aggregates = PartialAggregates.of(wide).compacted()
    datasets = Results(
        _chart_rows,
        avg_temperature=aggregates.avg_temperature(),
        condition_distribution=aggregates.condition_distribution().drop("count"),
        max_wind_per_city=aggregates.max_wind_per_city(),
        metrics_matrix=charts.metrics_matrix(aggregates.metrics_comparison()),
    )
    value = F.col("value")
    text = F.when(
        F.col("measure") == "share_pct", sentence(format_fixed_point(value, 1), "%")
    ).otherwise(format_fixed_point(value))
    return (
        datasets.as_one_table().filter(is_finite(value)).withColumn("value_text", text)
    )


def metrics_from_responses(
    responses_df: DataFrame, date_range: DateRange, timezone: str = "UTC"
) -> DataFrame:
    """Compute per-city metrics as if the responses had been loaded into empty tables, without writing anything."""
    records_df = to_records(flatten_responses(responses_df), timezone).filter(
        "city_id IS NOT NULL"
    )
    predicate = F.col("weather_id").isNotNull() & date_range.holds(
        F.col("observation_time")
    )
    return metrics_by_latest_name(records_df, predicate)


def _report_section(number: int, name: str, table: DataFrame) -> DataFrame:
    """Convert an analysis result to the report's long format.

    Expects an optional city column, at most one other key and a final value column. The metrics comparison has
    several value columns, so it is unpivoted first.
    """
    if name == "metrics_comparison":
        table = charts.metrics_matrix(table)
    *key_cols, value_col = table.columns
    detail_col = next((key for key in key_cols if key != "city_name"), None)
    if detail_col == "observation_time":
        table = table.withColumn(detail_col, time_text(F.col(detail_col)))
    return table.selectExpr(
        f"{number} AS section",
        f"'{name}' AS analysis",
        "city_name" if "city_name" in key_cols else "string(NULL) AS city_name",
        f"{detail_col or 'string(NULL)'} AS detail",
        f"double({value_col}) AS value",
    )


def _chart_rows(_: int, name: str, table: DataFrame) -> DataFrame:
    """Unpivot a chart dataset, using its first column as the label. The heat map is already in long format."""
    if name == "metrics_matrix":
        label_col = "city_name"
        long_df = table.withColumnRenamed("metric", "measure")
    else:
        label_col = table.columns[0]
        if label_col == "observation_time":
            table = table.withColumn(label_col, precise_time_text(F.col(label_col)))
        long_df = table.unpivot(label_col, None, "measure", "value")
    return long_df.selectExpr(
        f"'{name}' AS chart", f"{label_col} AS label", "measure", "value"
    )
