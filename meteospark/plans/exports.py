"""Export stored tables to CSV and import previous exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteospark.operators.selection import (
    DateRange,
    filter_by_date_range,
    normalize_input,
    select_columns,
)
from meteospark.session import cached, run_concurrently
from meteospark.sources.downloads import (
    INTERNAL_COLUMNS,
    IMPORTED_ROWS_SCHEMA,
    REJECTED_LINES_SCHEMA,
    parse_export_lines,
    write_csv,
)
from meteospark.sources.tables import AppendTable

# Export name prefix for each table. The export timestamp is appended to it.
EXPORT_PREFIXES = {
    "cities": "cities_data",
    "weather": "weather_data",
    "weather_observations": "weather_observations",
    "wide_observations": "weather_analysis",
}

# Display title for each table.
TITLES = {
    "cities": "Cities",
    "weather": "Weather",
    "weather_observations": "Weather Observations",
    "wide_observations": "Weather Analysis",
}

ColumnLists = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class TableView:
    """A table's title, row count and rows for display in the table browser."""

    title: str
    row_count: int
    rows: DataFrame

    @property
    def caption(self) -> str:
        """The Markdown caption for the table, or a placeholder message if it is empty."""
        if not self.row_count:
            return f"No data available to display for {self.title}."
        return f"**{self.title} table** ({self.row_count} rows)"


def browse(
    tables: Mapping[str, DataFrame], columns: ColumnLists | None = None
) -> dict[str, TableView]:
    """Return a view of each table with its row count and optional projection. Raise on unknown tables or columns."""
    projected = _project_tables(tables, columns)
    counts = dict(row_counts(tables).collect())
    return {
        name: TableView(TITLES.get(name, name), counts[name], normalize_input(df))
        for name, df in projected.items()
    }


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count``."""
    count_dfs = (
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def export_tables(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    exported_at: datetime,
    columns: ColumnLists | None = None,
) -> dict[str, str | None]:
    """Export each table to CSV with the same columns as ``browse``.

    Return the timestamped export name for each table. Empty tables are skipped and map to None.
    """

    def export_table(table_name: str, df: DataFrame) -> str | None:
        if df.isEmpty():
            return None
        export_name = (
            f"{EXPORT_PREFIXES.get(table_name, table_name)}_{exported_at:%Y%m%d_%H%M%S}"
        )
        write_csv(df, f"{output_dir}/{export_name}")
        return export_name

    spark = next(iter(tables.values())).sparkSession
    export_jobs = (
        partial(export_table, *item)
        for item in _project_tables(tables, columns).items()
    )
    return dict(zip(tables, run_concurrently(spark, export_jobs)))


def export_date_range(
    wide: DataFrame,
    date_range: DateRange,
    path: str,
    columns: Sequence[str] | None = None,
) -> StructType:
    """Export a date range of the wide table, optionally selecting columns, and return the output schema."""
    export_df = _project_columns(
        filter_by_date_range(normalize_input(wide), date_range), columns
    )
    write_csv(export_df, path)
    return export_df.schema


def import_exports(
    lines_df: DataFrame, output_dir: str, batch_id: str
) -> tuple[AppendTable, AppendTable]:
    """Parse exported CSV lines, append typed rows and rejected lines to separate tables, and return both tables."""
    imported_table = AppendTable(
        lines_df.sparkSession, f"{output_dir}/imported_rows", IMPORTED_ROWS_SCHEMA
    )
    rejected_table = AppendTable(
        lines_df.sparkSession, f"{output_dir}/rejected_lines", REJECTED_LINES_SCHEMA
    )
    parsed_df = parse_export_lines(lines_df).withColumn(
        "line_text", F.expr("nvl2(reject_reason, line_text, NULL)")
    )
    with cached(parsed_df):
        rejected_table.append(parsed_df.filter("reject_reason IS NOT NULL"), batch_id)
        imported_table.append(parsed_df.filter("reject_reason IS NULL"), batch_id)
    return imported_table, rejected_table


def _project_tables(
    tables: Mapping[str, DataFrame], columns: ColumnLists | None
) -> dict[str, DataFrame]:
    columns = columns or {}
    if unknown_tables := sorted(set(columns) - set(tables)):
        raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
    return {
        name: _project_columns(df, columns.get(name)) for name, df in tables.items()
    }


def _project_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    return (
        select_columns(df, [name.lower() for name in columns])
        if columns
        else df.drop(*INTERNAL_COLUMNS)
    )
