"""Transform landing rows into the star schema, and denormalize the star schema into the wide table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meteospark.functions.numbers import is_finite, kelvin_to_celsius
from meteospark.functions.times import (
    FIRST_EPOCH_SECOND,
    LAST_EPOCH_SECOND,
    epoch_to_time,
)
from meteospark.scaling.joins import lookup_join
from meteospark.schemas import (
    BIGINT,
    CITIES_SCHEMA,
    CONDITIONS_SCHEMA,
    FACTS_SCHEMA,
    OBS_DATE,
    TEMPERATURE_COLUMNS,
    WIDE_SCHEMA,
)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension keyed on its first column. Each row is overwritten by the last ingested record."""

    schema: StructType

    @property
    def key(self) -> str:
        """The key column that facts reference."""
        return self.schema.names[0]

    @property
    def labels(self) -> list[str]:
        """The attribute columns that the dimension adds to a fact."""
        return self.schema.names[1:]

    @property
    def stored_schema(self) -> StructType:
        """The schema plus the ``ingest_seq`` of each row's source record, which is null if unknown."""
        return StructType([*self.schema, StructField("ingest_seq", BIGINT)])

    def project(self, records: DataFrame) -> DataFrame:
        """Select the dimension's columns from landing rows or records with a non-null key."""
        return (
            _rename_condition_column(records)
            .filter(f"{self.key} IS NOT NULL")
            .selectExpr(*self.stored_schema.names)
        )

    def latest(self, records: DataFrame) -> DataFrame:
        """Return the last ingested attributes per key, including nulls. Map-side aggregation handles skewed keys."""
        latest_record = F.expr(
            f"max_by(struct({', '.join(self.labels)}, ingest_seq), struct(ingest_seq)) AS newest"
        )
        return (
            self.project(records)
            .groupBy(self.key)
            .agg(latest_record)
            .selectExpr(self.key, "newest.*")
        )

    def merge(self, existing: DataFrame, records: DataFrame) -> DataFrame:
        """Upsert records into the dimension without deleting rows. The result does not depend on batch boundaries."""
        return self.latest(
            self.project(ensure_ingest_seq(existing)).unionByName(self.project(records))
        )

    def changed_keys(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return the keys that were inserted, deleted or updated between two snapshots of the dimension."""
        combined = before.selectExpr(*self.schema.names).unionByName(
            after.selectExpr(*self.schema.names)
        )
        return (
            combined.groupBy(*self.schema.names)
            .count()
            .filter("count = 1")
            .select(self.key)
        )


CITY = Dimension(CITIES_SCHEMA)
CONDITION = Dimension(CONDITIONS_SCHEMA)


def ensure_ingest_seq(dim_df: DataFrame) -> DataFrame:
    """Add a null ``ingest_seq`` column if it is missing, so that any incoming record supersedes these rows."""
    return (
        dim_df
        if "ingest_seq" in dim_df.columns
        else dim_df.selectExpr("*", "bigint(NULL) AS ingest_seq")
    )


def to_records(landing: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert landing rows to Celsius and local time in ``zone``, dropping rows that cannot be converted."""
    epoch_seconds = F.col("observation_time")
    is_convertible = epoch_seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND)
    converted = {"observation_time": epoch_to_time(epoch_seconds, zone)}
    for name in TEMPERATURE_COLUMNS:
        kelvin = F.col(name)
        is_convertible &= is_finite(kelvin)
        converted[name] = kelvin_to_celsius(kelvin)
    return _select_schema_columns(
        WIDE_SCHEMA,
        _rename_condition_column(landing).filter(is_convertible).withColumns(converted),
    )


def to_facts(records: DataFrame) -> DataFrame:
    """Select the fact table columns from the records."""
    return _select_schema_columns(FACTS_SCHEMA, records)


def star_join(facts: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join facts to both dimensions, dropping facts with a null or unknown foreign key."""
    wide = lookup_join(
        facts, conditions.selectExpr(*CONDITIONS_SCHEMA.names), CONDITION.key
    )
    return _select_schema_columns(
        WIDE_SCHEMA,
        lookup_join(wide, cities.selectExpr(*CITIES_SCHEMA.names), CITY.key),
    )


def orphan_facts(
    facts: DataFrame, cities: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return the facts that ``star_join`` drops, with the status of each foreign key: 'null', 'unknown' or 'ok'."""
    return _find_orphans(facts, cities, conditions).select(
        "ingest_seq",
        "city_id",
        "weather_id",
        "observation_time",
        "city_status",
        "condition_status",
    )


def find_unmatched_facts(
    facts: DataFrame, cities: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return the facts with non-null foreign keys that ``star_join`` drops until their dimension rows arrive."""
    keyed_facts = facts.filter(
        f"{CITY.key} IS NOT NULL AND {CONDITION.key} IS NOT NULL"
    )
    return _find_orphans(keyed_facts, cities, conditions).select(*FACTS_SCHEMA.names)


def relabel(wide: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Refresh the dimension attributes of wide rows, and flag ``city_changed`` and ``condition_changed``.

    Rows with no match in the given dimension rows keep their existing attributes.
    """
    columns = wide.columns
    for flag, dimension, dim_df in (
        ("condition_changed", CONDITION, conditions),
        ("city_changed", CITY, cities),
    ):
        attributes = f"struct({', '.join(dimension.labels)})"
        updates = {
            name: F.expr(f"IF(fresh IS NULL, {name}, fresh.{name})")
            for name in dimension.labels
        }
        updates[flag] = F.expr(f"fresh IS NOT NULL AND NOT fresh <=> {attributes}")
        lookup_df = dim_df.selectExpr(dimension.key, f"{attributes} AS fresh")
        wide = (
            lookup_join(wide, lookup_df, dimension.key, how="left")
            .withColumns(updates)
            .drop("fresh")
        )
    return wide.selectExpr(*columns, "city_changed", "condition_changed")


def _find_orphans(
    facts: DataFrame, cities: DataFrame, conditions: DataFrame
) -> DataFrame:
    for status_col, key, dim_df in (
        ("condition_status", CONDITION.key, conditions),
        ("city_status", CITY.key, cities),
    ):
        facts = lookup_join(
            facts, dim_df.selectExpr(key, f"'ok' AS {status_col}"), key, how="left"
        )
        facts = facts.withColumn(
            status_col,
            F.expr(f"coalesce({status_col}, IF({key} IS NULL, 'null', 'unknown'))"),
        )
    return facts.filter("city_status <> 'ok' OR condition_status <> 'ok'")


def _select_schema_columns(schema: StructType, df: DataFrame) -> DataFrame:
    """Select the schema's columns, plus the date partition column if present so later steps can prune partitions."""
    return df.selectExpr(*schema.names, *([OBS_DATE] if OBS_DATE in df.columns else []))


def _rename_condition_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("weather_main", "weather_condition")
