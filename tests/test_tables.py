from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meteospark.schemas import BIGINT, DATE, schema_of
from meteospark.session import materialize, run_concurrently, scratch_scope
from meteospark.sources.files import Folder
from meteospark.sources.tables import AppendTable, VersionedTable
from tests.builders import SimulatedCrash, inject_failure, table, sorted_values

SCHEMA = schema_of(x=BIGINT, day=DATE)


def rows(**days):
    """Build a DataFrame from ``d<day of January>=<x>`` keyword arguments; ``d0`` gives a null date."""
    return table(
        SCHEMA,
        (
            {"x": x, "day": date(2024, 1, int(day[1:])) if day != "d0" else None}
            for day, x in days.items()
        ),
    )


@pytest.fixture
def appended(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "a table"), SCHEMA, F.col("day"))


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), SCHEMA, F.col("day"))


def test_new_tables_are_empty(appended, versioned):
    for new_table in (appended, versioned):
        assert new_table.read().collect() == []
        assert new_table.read().dtypes == [
            ("x", "bigint"),
            ("day", "date"),
            ("obs_date", "date"),
        ]


def test_append_is_idempotent_per_batch(appended):
    appended.append(rows(d1=1, d0=2), "1")
    appended.append(rows(d1=9), "1")
    appended.append(rows(d1=1), "second")
    appended.append(rows(), "third")
    assert sorted_values(appended.read(), "x") == [1, 1, 2]


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(appended):
    writer_without_marker = rows(d1=9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(
        appended.folder / "batch=b/write=stopped/obs_date=2024-01-01"
    )
    assert appended.read().collect() == []
    appended.append(rows(d2=1), "b")
    assert sorted_values(appended.read(), "x") == [1]


@pytest.mark.parametrize("name", ["", "a/../..", "*"])
def test_batch_name_validation_prevents_path_traversal(appended, name):
    with pytest.raises(ValueError, match="batch name"):
        appended.append(rows(d1=1), name)


def test_compaction_preserves_rows_and_keeps_retries_idempotent(appended, monkeypatch):
    for hour in (2, 9, 10):
        appended.append(rows(d1=hour, d0=-hour), f"hour-{hour}")
    expected = [-10, -9, -2, 2, 9, 10]
    inject_failure(monkeypatch, appended.compacted, "_publish")
    with pytest.raises(SimulatedCrash):
        appended.compact(through="hour-9")
    assert sorted_values(appended.read(), "x") == expected

    assert appended.compact(through="hour-9") == ["hour-2", "hour-9"]
    assert appended.compact(through="hour-9") == []
    appended.append(rows(d1=2), "hour-2")
    appended.append_batches(rows(d1=9, d2=10), F.concat(F.lit("hour-"), "x"))
    assert sorted_values(appended.read(), "x") == expected
    assert sorted_values(appended.read(["hour-9", "hour-10"]), "x") == [-10, -9, 9, 10]
    assert len(appended.compacted.read().inputFiles()) == 2
    assert [Path(path).name for path in appended.superseded()[:2]] == [
        "batch=hour-2",
        "batch=hour-9",
    ]


def test_incremental_compaction_rewrites_only_affected_partitions_and_splits_large_ones(
    appended, monkeypatch, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr("meteospark.sources.tables.ROWS_PER_FILE", 100)
    appended.append(rows(d1=1, d2=2), "a")
    appended.compact()
    first_day_files = appended.read_days(["2024-01-01"]).inputFiles()
    appended.append(
        rows(d2=0).withColumn("x", F.explode(F.sequence(F.lit(1), F.lit(299)))), "b"
    )
    assert appended.read_days(["2024-01-02", "2024-01-03"]).count() == 300
    appended.compact()
    assert appended.read_days(["2024-01-01"]).inputFiles() == first_day_files
    assert len(appended.read_days(["2024-01-02"]).inputFiles()) in (2, 3)


def test_finds_latest_version_for_any_version_count(versioned):
    for number in range(1, 20):
        versioned.folder.create_text(
            f"_versions/{number}.json", f'{{"number": {number}}}'
        )
        assert versioned.version().number == number


def test_scratch_tables_are_deleted_on_scope_exit_unless_retained(spark):
    with scratch_scope() as retain:
        (temp_df,) = run_concurrently(spark, [lambda: materialize(rows(d1=1))])
        scratch_dir = Path(temp_df.inputFiles()[0].removeprefix("file://")).parent
        assert scratch_dir.exists()
        retained_df = retain(temp_df)
    assert not scratch_dir.exists()
    assert sorted_values(retained_df, "x") == [1]


def test_reader_has_snapshot_isolation_during_self_overwrite(versioned):
    versioned.replace(rows(d1=1, d2=2))
    snapshot_df = versioned.read()
    versioned.replace(snapshot_df.filter("x = 2").withColumn("x", F.lit(20)))
    assert sorted_values(snapshot_df, "x") == [1, 2]
    assert sorted_values(versioned.read(), "x") == [20]


def test_failed_write_leaves_table_unchanged(versioned):
    versioned.replace(rows(d1=1))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        versioned.replace(
            versioned.read().withColumn("x", F.raise_error("disk full").cast("bigint"))
        )
    assert sorted_values(versioned.read(), "x") == [1]


def test_date_partitions_support_overwrite_append_and_drop(versioned):
    versioned.replace(rows(d1=1, d2=2, d3=3, d0=4))
    versioned.replace_days(rows(d2=20, d0=40))
    assert sorted_values(versioned.read(), "x") == [1, 3, 20, 40]
    versioned.amend(rows(d1=10), ["2024-01-03"], batch=5)
    assert sorted_values(versioned.read(), "x") == [1, 10, 20, 40]
    assert sorted_values(versioned.read_days(["2024-01-01"]), "x") == [1, 10]
    assert versioned.version().made_from == {"batch": 5}


def test_superseded_partitions_are_listed_but_not_deleted(versioned):
    versioned.replace(rows(d1=1, d2=2))
    versioned.replace_days(rows(d2=20))
    (old_dir,) = map(Path, versioned.superseded())
    assert old_dir.name == "obs_date=2024-01-02" and old_dir.is_dir()
    assert not any(
        old_dir.parent.name in file and old_dir.name in file
        for file in versioned.read().inputFiles()
    )


def test_staging_cleans_up_unmoved_partitions(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    with folder.staged(rows(d1=1, d2=2), "x") as staged_paths:
        folder.move(staged_paths["1"], "one")
        with pytest.raises(FileExistsError):
            folder.move(staged_paths["2"], "theirs")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["one", "theirs"]
