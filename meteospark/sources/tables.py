"""Two table layouts that make plain Parquet writes safe to interrupt and retry.

Both assume a single writer per table. A table given a ``day`` expression is partitioned by it, and reads expose
that date as an extra ``obs_date`` column that supports partition pruning.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meteospark.scaling.joins import lookup_join
from meteospark.scaling.partitions import requires_shuffle
from meteospark.schemas import DATE, OBS_DATE, STRING
from meteospark.session import materialize, scratch_scope
from meteospark.sources.files import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder

# Spark's partition value for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Column holding the name of the batch in which a row was appended.
BATCH_COLUMN = "batch"

ROWS_PER_FILE = 2_000_000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS array<{schema.simpleString()}>)) LIMIT 0"
    )


def collect_partition_dates(df: DataFrame, day: Column) -> list[str]:
    """Collect the distinct dates as sorted partition values. The result is bounded by date range, not row count."""
    return sorted(
        row[0] for row in df.select(_partition_value(day)).distinct().collect()
    )


def in_partition_dates(day: Column, dates: list[str]) -> Column:
    """Build a predicate that matches dates returned by ``collect_partition_dates``."""
    return _partition_value(day).isin(dates)


def repartition_by_day(df: DataFrame, schema: StructType, day: Column) -> DataFrame:
    """Conform to the schema, add ``obs_date`` and rebalance so a partitioned write produces few, evenly sized files.

    Unshuffled input from a date-partitioned table needs no rebalancing. Rebalancing splits a large day across tasks.
    """
    dated_df = df.to(schema).withColumn(OBS_DATE, day)
    return (
        dated_df
        if OBS_DATE in df.columns and not requires_shuffle(df)
        else dated_df.hint("rebalance", OBS_DATE)
    )


class _ParquetTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: Column | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.day = day

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.day is None:
            return df.to(self.schema).write
        return repartition_by_day(df, self.schema, self.day).write.partitionBy(OBS_DATE)

    def _read(
        self, dir_names: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = StructType(
            [
                *(schema or self.schema),
                *([] if self.day is None else [StructField(OBS_DATE, DATE)]),
            ]
        )
        paths = [self.folder / name for name in dir_names]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).selectExpr(*schema.names)


class AppendTable(_ParquetTable):
    """A table of named batches with idempotent appends. Readers see only committed batches.

    Each batch stays in its own directory until ``compact`` merges it into a few files per day. Batches are ordered by
    name using natural sort order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, day)
        schema_with_batch = StructType([*schema, StructField(BATCH_COLUMN, STRING)])
        self.compacted = _CompactedTable(
            spark, f"{path}/compacted", schema_with_batch, day
        )

    def batches(self) -> list[str]:
        """Return the names of all committed batches, compacted or not."""
        compacted_version = self.compacted.version()
        return sorted(
            [
                *_get_compacted_batches(compacted_version),
                *self._waiting(compacted_version),
            ],
            key=_batch_sort_key,
        )

    def waiting_batches(self) -> list[str]:
        """Return the names of committed batches pending compaction."""
        return sorted(self._waiting(self.compacted.version()), key=_batch_sort_key)

    def has(self, batch: str) -> bool:
        """Return whether the batch is committed, without listing other batches."""
        compacted_version = self.compacted.version()
        return batch in _get_compacted_batches(compacted_version) or bool(
            self._waiting(compacted_version, [_validate_batch_name(batch)])
        )

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_with_batch(batches).drop(BATCH_COLUMN)

    def read_with_batch(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the same rows as ``read``, including the ``batch`` column."""
        compacted_version = self.compacted.version()
        pending_df = self._read(
            self._waiting(compacted_version, batches).values(), self.compacted.schema
        )
        compacted_batches = (
            _get_compacted_batches(compacted_version)
            if batches is None
            else sorted(
                set(batches).intersection(_get_compacted_batches(compacted_version))
            )
        )
        if not compacted_batches:
            return pending_df
        compacted_df = self.compacted.read(compacted_version.number)
        return pending_df.unionByName(
            compacted_df
            if batches is None
            else compacted_df.filter(F.col(BATCH_COLUMN).isin(compacted_batches))
        )

    def read_days(self, dates: Sequence[str]) -> DataFrame:
        """Read the given date partitions without listing files in other partitions."""
        compacted_version = self.compacted.version()
        pending_dirs = self._waiting(compacted_version).values()
        partition_dirs = (
            self.folder.find(
                f"{_build_brace_glob(pending_dirs)}/{OBS_DATE}={_build_brace_glob(dates)}"
            )
            if pending_dirs and dates
            else []
        )
        return self._read(partition_dirs).unionByName(
            self.compacted.read_days(dates, compacted_version.number).drop(BATCH_COLUMN)
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Append a batch unless already committed. Each attempt uses its own directory, so partial writes are harmless."""
        if not self.has(batch):
            self._writer(df).options(**SUCCESS_MARKER_OPTIONS).parquet(
                self.folder / f"{BATCH_COLUMN}={batch}/{_new_write_dir_name()}"
            )

    def append_batches(self, df: DataFrame, batch_expr: Column) -> None:
        """Append multiple batches in one pass, assigning rows by ``batch_expr`` and skipping committed batches."""
        date_cols = {} if self.day is None else {OBS_DATE: self.day}
        new_df = (
            df.to(self.schema)
            .withColumns({BATCH_COLUMN: batch_expr, **date_cols})
            .filter(~F.col(BATCH_COLUMN).isin(self.batches()))
        )
        with self.folder.staged(
            new_df.hint("rebalance", BATCH_COLUMN, *date_cols), BATCH_COLUMN, *date_cols
        ) as staged_dirs:
            for name, staged_dir in staged_dirs.items():
                self.folder.touch(f"{staged_dir}/{SUCCESS_MARKER}")
                self.folder.move(
                    staged_dir,
                    f"{BATCH_COLUMN}={_validate_batch_name(name)}/{_new_write_dir_name()}",
                )

    def compact(self, through: str | None = None) -> list[str]:
        """Compact pending batches up to and including ``through`` (all by default) and return their names.

        Only the affected date partitions are rewritten. The commit is atomic, so an interrupted compaction
        changes nothing. Compacted batch names are recorded, so retried appends are still skipped.
        """
        pending_batches = self.waiting_batches()
        if through is not None:
            pending_batches = [
                name
                for name in pending_batches
                if _batch_sort_key(name) <= _batch_sort_key(through)
            ]
        if pending_batches:
            pending_df = self.read_with_batch(pending_batches)
            batches = [
                *_get_compacted_batches(self.compacted.version()),
                *pending_batches,
            ]
            if self.day is None:
                self.compacted.replace(
                    pending_df.unionByName(self.compacted.read()), batches=batches
                )
            else:
                compacted_df = self.compacted.read_days(
                    collect_partition_dates(pending_df, F.col(OBS_DATE))
                )
                self.compacted.replace_days(
                    pending_df.unionByName(compacted_df), batches=batches
                )
        return pending_batches

    def withdraw(self, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all of its columns, rewriting and compacting the table."""
        remaining_df = lookup_join(
            self.read_with_batch(), keys_df, *keys_df.columns, how="left_anti"
        )
        self.compacted.replace(remaining_df, batches=self.batches())

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction. Expire them only when no job is reading or writing the table."""
        compacted_dirs = {
            f"{BATCH_COLUMN}={name}"
            for name in _get_compacted_batches(self.compacted.version())
        }
        superseded_dirs = compacted_dirs.intersection(
            self.folder.find(f"{BATCH_COLUMN}=*")
        )
        return [
            *(self.folder / name for name in sorted(superseded_dirs)),
            *self.compacted.superseded(),
        ]

    def _waiting(
        self, compacted_version: Version, batches: Sequence[str] | None = None
    ) -> dict[str, str]:
        """Map each pending batch to its successful write directory, without listing inside compacted batches."""
        if batches is None:
            batches = [
                name.removeprefix(f"{BATCH_COLUMN}=")
                for name in self.folder.find(f"{BATCH_COLUMN}=*")
            ]
        patterns = [
            f"{BATCH_COLUMN}={name}/write=*"
            for name in set(batches).difference(
                _get_compacted_batches(compacted_version)
            )
        ]
        markers = (
            self.folder.find(f"{_build_brace_glob(patterns)}/{SUCCESS_MARKER}")
            if patterns
            else []
        )
        return {
            name.split("/")[0].removeprefix(f"{BATCH_COLUMN}="): name.rpartition("/")[0]
            for name in markers
        }


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data directories and the lineage metadata recorded by the writer."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    made_from: dict[str, Any] = field(default_factory=dict)

    @property
    def days(self) -> list[str]:
        """The partition dates in this snapshot, for a date-partitioned table."""
        return sorted(set(map(_parse_partition_value, self.folders)))


class VersionedTable(_ParquetTable):
    """A table with atomic full or per-partition overwrites, so readers always see a consistent snapshot.

    Each write goes to a new directory and is committed by a numbered manifest that lists the active directories.
    A write can therefore read the table it overwrites, and a failed write leaves the previous version intact.
    """

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 is the empty table before the first write."""
        version_number = self._newest() if version_number is None else version_number
        return (
            Version(
                **json.loads(self.folder.read_text(f"_versions/{version_number}.json"))
            )
            if version_number
            else Version()
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        return self._read(self.version(version_number).folders)

    def read_days(
        self, dates: Iterable[str], version_number: int | None = None
    ) -> DataFrame:
        """Read the given date partitions of a version without listing files in other partitions."""
        requested_dates = set(dates)
        return self._read(
            name
            for name in self.version(version_number).folders
            if _parse_partition_value(name) in requested_dates
        )

    def replace(self, df: DataFrame, **lineage: Any) -> None:
        """Overwrite the entire table."""
        self._publish(self._write(df), lambda _: False, lineage)

    def replace_days(self, df: DataFrame, **lineage: Any) -> None:
        """Overwrite only the date partitions present in ``df``."""
        written_dirs = self._write(df)
        written_dates = set(map(_parse_partition_value, written_dirs))
        self._publish(written_dirs, lambda day: day not in written_dates, lineage)

    def amend(
        self, df: DataFrame, dates_to_drop: Iterable[str], **lineage: Any
    ) -> None:
        """Atomically drop the given date partitions and append ``df``, which may contain any dates."""
        dropped_dates = set(dates_to_drop)
        self._publish(self._write(df), lambda day: day not in dropped_dates, lineage)

    def superseded(self) -> list[str]:
        """Return the directories not in the latest version. Expire them only when no job is reading or writing the table."""
        all_dirs = self.folder.find(
            "write=*" if self.day is None else f"write=*/{OBS_DATE}=*"
        )
        return [
            self.folder / name
            for name in sorted(set(all_dirs) - set(self.version().folders))
        ]

    def _newest(self) -> int:
        """Find the latest version number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(version_number: int) -> bool:
            return not self.folder.has(f"_versions/{version_number}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return (
            bisect_left(range(upper_bound), True, upper_bound // 4 + 1, key=is_missing)
            - 1
        )

    def _write(self, df: DataFrame) -> list[str]:
        name = _new_write_dir_name()
        self._writer(df).parquet(self.folder / name)
        return [name] if self.day is None else self.folder.find(f"{name}/{OBS_DATE}=*")

    def _publish(
        self,
        written_dirs: list[str],
        should_retain_date: Callable[[str], bool],
        lineage: dict[str, Any],
    ) -> None:
        current_version = self.version()
        retained_dirs = [
            name
            for name in current_version.folders
            if should_retain_date(_parse_partition_value(name))
        ]
        new_version = Version(
            current_version.number + 1, retained_dirs + written_dirs, lineage
        )
        self.folder.create_text(
            f"_versions/{new_version.number}.json", json.dumps(asdict(new_version))
        )


class _CompactedTable(VersionedTable):
    """A versioned table that limits the number of files in each date partition based on its row count."""

    def _write(self, df: DataFrame) -> list[str]:
        with scratch_scope():
            return super()._write(df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.day is None:
            return df.to(self.schema).hint("rebalance").write
        keyed_df = df.withColumn("_day", _partition_value(F.col(OBS_DATE)))
        file_counts_df = materialize(
            keyed_df.groupBy("_day").agg(
                F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")
            )
        )
        joined_df = lookup_join(keyed_df, file_counts_df, "_day")
        repartitioned_df = joined_df.repartition(
            F.col(OBS_DATE), F.pmod(F.xxhash64(*self.schema.names), F.col("_files"))
        )
        return repartitioned_df.select(*self.schema.names, OBS_DATE).write.partitionBy(
            OBS_DATE
        )


def _get_compacted_batches(compacted_version: Version) -> list[str]:
    return compacted_version.made_from.get("batches", [])


def _batch_sort_key(name: str) -> list[str | int]:
    return [
        int(part) if i % 2 else part
        for i, part in enumerate(re.split("([0-9]+)", name))
    ]


def _validate_batch_name(batch: str) -> str:
    if not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"a batch name may hold only letters, digits, '-' and '_': {batch!r}"
        )
    return batch


def _build_brace_glob(patterns: Iterable[str]) -> str:
    return f"{{{','.join(patterns)}}}"


def _new_write_dir_name() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _partition_value(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(NULL_PARTITION))


def _parse_partition_value(name: str) -> str:
    return name.rpartition("=")[2]
