"""Warehouse tables maintained by the load jobs, stored under one root directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators.selection import (
    DateRange,
    landing_day,
    observation_day,
    prune_date_partitions,
)
from meteospark.operators.star import CITY, CONDITION, ensure_ingest_seq, star_join
from meteospark.schemas import FACTS_SCHEMA, LANDING_SCHEMA, REJECTS_SCHEMA
from meteospark.session import run_concurrently, new_scratch_path
from meteospark.sources.tables import AppendTable, VersionedTable
from meteospark.sources.wide import WideTable

IMPORTED_BATCH = "imported"


class Warehouse:
    """The rejects, landing, star schema and wide tables. Tables that have never been written read as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.rejects = AppendTable(spark, f"{root}/rejects", REJECTS_SCHEMA)
        self.landing = AppendTable(
            spark, f"{root}/raw_data", LANDING_SCHEMA, landing_day()
        )
        self.cities = VersionedTable(spark, f"{root}/cities", CITY.stored_schema)
        self.conditions = VersionedTable(
            spark, f"{root}/weather", CONDITION.stored_schema
        )
        self.facts = AppendTable(
            spark, f"{root}/weather_observations", FACTS_SCHEMA, observation_day()
        )
        self.wide = WideTable(spark, f"{root}/wide_observations")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space for trial runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def wide_view(self, date_range: DateRange | None = None) -> DataFrame:
        """Compute the wide table at read time by joining the facts to both full dimension tables."""
        facts = self.facts.read()
        return star_join(
            prune_date_partitions(facts, date_range) if date_range else facts,
            self.cities.read(),
            self.conditions.read(),
        )

    def read_wide(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the materialized wide table, falling back to the view. ``date_range`` selects whole date partitions."""
        if not self.wide.version().folders:
            return self.wide_view(date_range)
        return (
            prune_date_partitions(self.wide.read(), date_range)
            if date_range
            else self.wide.read()
        )

    def browsable_tables(self) -> dict[str, DataFrame]:
        """Return the four tables that users can browse and export, keyed by name."""
        return {
            "cities": self.cities.read(),
            "weather": self.conditions.read(),
            "weather_observations": self.facts.read(),
            "wide_observations": self.read_wide(),
        }

    def import_tables(
        self,
        landing: DataFrame | None = None,
        cities: DataFrame | None = None,
        conditions: DataFrame | None = None,
        facts: DataFrame | None = None,
    ) -> Warehouse:
        """Seed the warehouse with copies of existing tables. The import is idempotent."""
        import_jobs = []
        for table, df in ((self.landing, landing), (self.facts, facts)):
            if df is not None:
                import_jobs.append(partial(table.append, df, IMPORTED_BATCH))
        for dimension, df in ((self.cities, cities), (self.conditions, conditions)):
            if df is not None and not dimension.version().number:
                import_jobs.append(partial(dimension.replace, ensure_ingest_seq(df)))
        run_concurrently(self.spark, import_jobs)
        return self
