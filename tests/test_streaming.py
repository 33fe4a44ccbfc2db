from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meteospark.queries import live_sql
from meteospark.schemas import FACTS_SCHEMA, OBS_DATE
from meteospark.session import get_shared_dir
from meteospark.sources.extracts import read_extract
from meteospark.sources.files import Folder
from meteospark.sources.tables import AppendTable, VersionedTable
from meteospark.streaming import per_city, per_day
from meteospark.streaming.inbox import run_available_now, read_inbox
from meteospark.streaming.loading import load_stream
from tests.builders import (
    NOON,
    body,
    replies,
    inject_failure,
    table,
    sorted_values,
    values,
    wide,
)
from tests.comparison import assert_same_rows, run_sql

# Job name -> (source table, job function, output table factory, reference SQL for the final result).
JOBS = {
    "latest": (
        "raw_data",
        per_city.keep_latest_conditions,
        per_city.latest_conditions_table,
        live_sql.STREAM_LATEST_CONDITIONS,
    ),
    "report": (
        "weather_observations",
        per_city.keep_city_report,
        per_city.city_report_table,
        live_sql.STREAM_CITY_REPORT,
    ),
    "trend": (
        "wide_observations",
        per_day.keep_hourly_trend,
        per_day.hourly_trend_table,
        live_sql.STREAM_HOURLY_TREND,
    ),
    "episodes": (
        "weather_observations",
        per_day.keep_rain_episodes,
        per_day.episodes_table,
        live_sql.STREAM_RAIN_EPISODES,
    ),
    "alerts": (
        "api_responses",
        per_day.raise_spike_alerts,
        per_day.alerts_table,
        live_sql.STREAM_SPIKE_ALERTS,
    ),
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an optional DataFrame to the inbox and runs a job on all available input."""
    delivery_ids = count()

    def run(job, path, schema, df=None):
        if df is not None:
            df.write.parquet(str(tmp_path / "inbox" / f"delivery_{next(delivery_ids)}"))
        run_available_now(job(read_inbox(spark, str(tmp_path / "inbox"), schema), path))

    return run


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_sql_with_out_of_order_data_and_batch_replay(
    spark, awkward_dir, deliver, output, monkeypatch, name
):
    source, job, open_table, sql = JOBS[name]
    if name == "report":
        job = partial(
            job,
            cities=read_extract(spark, awkward_dir, "cities"),
            conditions=read_extract(spark, awkward_dir, "weather"),
        )
    df = read_extract(spark, awkward_dir, source)
    first_batch, second_batch, third_batch = (
        df.filter(F.pmod(F.hash("ingest_seq", "_metadata.file_name"), 3) == bucket)
        for bucket in range(3)
    )

    deliver(job, output, df.schema, first_batch)
    inject_failure(
        monkeypatch,
        *(
            (AppendTable, "append")
            if name == "alerts"
            else (VersionedTable, "_publish")
        ),
        after=True,
    )
    with pytest.raises(StreamingQueryException):
        deliver(job, output, df.schema, second_batch)
    deliver(job, output, df.schema, third_batch)
    assert_same_rows(
        open_table(spark, output).read().drop(OBS_DATE), run_sql(sql, awkward_dir)
    )


def test_load_stream_recovers_from_invalid_batch_and_crash(
    warehouse, deliver, monkeypatch
):
    load = partial(deliver, load_stream, warehouse.root, replies().schema)
    load(replies({"ingest_seq": 1, "body": "{}"}))
    load(replies({"ingest_seq": 9, "body": body(name="Newest")}))
    assert values(warehouse.wide.read(), "city_name") == ["Newest"]

    inject_failure(monkeypatch, VersionedTable, "amend")
    with pytest.raises(StreamingQueryException):
        load(replies({"ingest_seq": 5, "body": body(name="Late", dt=86400)}))
    load()
    assert sorted_values(warehouse.wide.read(), "ingest_seq", "city_name") == [
        (5, "Newest"),
        (9, "Newest"),
    ]
    assert values(warehouse.rejects.read(), "ingest_seq") == [1]


def test_late_reading_merges_episodes_across_midnight(spark, deliver, output):
    start_time = datetime(2024, 1, 10, 22)

    def ingest_and_get_episode_sizes(*hours):
        df = table(
            FACTS_SCHEMA,
            (
                {"observation_time": start_time + timedelta(hours=hour)}
                for hour in hours
            ),
            city_id=1,
            rain=1.0,
        )
        deliver(per_day.keep_rain_episodes, output, FACTS_SCHEMA, df)
        return sorted_values(per_day.episodes_table(spark, output).read(), "readings")

    assert ingest_and_get_episode_sizes(0, 3, 4) == [1, 2]
    assert ingest_and_get_episode_sizes(100) == [1, 1, 2]
    assert ingest_and_get_episode_sizes(2.5) == [1, 4]


def test_month_old_rain_reading_rewrites_only_affected_episode(spark, deliver, output):
    def ingest_rain_readings(*hours):
        df = table(
            FACTS_SCHEMA,
            ({"observation_time": NOON + timedelta(hours=hour)} for hour in hours),
            city_id=1,
            rain=1.0,
        )
        deliver(per_day.keep_rain_episodes, output, FACTS_SCHEMA, df)

    scratch_dir = Folder(spark, get_shared_dir(spark))
    episodes = per_day.episodes_table(spark, output)
    scratch_tables = scratch_dir.find("table-*")
    ingest_rain_readings(*range(0, 74, 2), *range(120, 30 * 24, 24))
    ingest_rain_readings(-2)
    ingest_rain_readings(-50 * 365 * 24)
    assert [path.rpartition("=")[2] for path in episodes.superseded()] == ["2024-01-13"]
    assert sorted_values(episodes.read(), "readings") == [1] * 26 + [38]
    assert scratch_dir.find("table-*") == scratch_tables


def test_alert_batch_prunes_date_partitions_even_after_compaction(
    spark, deliver, output, monkeypatch
):
    monkeypatch.setattr(per_day, "MAX_WAITING_BATCHES", 2)
    original_read_days = AppendTable.read_days
    captured_dfs = []

    def spy_read_days(alerts, days):
        captured_dfs.append(original_read_days(alerts, days))
        return captured_dfs[-1]

    monkeypatch.setattr(AppendTable, "read_days", spy_read_days)
    for timestamps in ([1, 86_401], [2], [3, 86_402], [1, 2, 3, 4]):
        df = replies(
            *(
                {"body": body(main={"temp": 320}, dt=timestamp)}
                for timestamp in timestamps
            )
        )
        deliver(per_day.raise_spike_alerts, output, df.schema, df)
    assert [
        "obs_date=1970-01-01" in file for file in captured_dfs[-1].inputFiles()
    ] == [True, True]
    assert per_day.alerts_table(spark, output).read().count() == 6


def test_alert_is_emitted_only_by_first_batch_containing_spike(spark, deliver, output):
    for kelvins in ([313.15, 313.16, 313.16], [313.16, 320]):
        df = replies(*({"body": body(main={"temp": kelvin})} for kelvin in kelvins))
        deliver(per_day.raise_spike_alerts, output, df.schema, df)
    alerts = per_day.alerts_table(spark, output)
    assert [
        values(alerts.read([batch]), "temperature") for batch in alerts.batches()
    ] == [[40.01], [46.85]]


def test_streaming_into_existing_table_without_checkpoint_raises(
    deliver, output, tmp_path
):
    df = wide({"country": "XA", "temperature": 5.0})
    deliver(per_day.keep_hourly_trend, output, df.schema, df)
    copy_path = shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        deliver(per_day.keep_hourly_trend, str(copy_path), df.schema, df)


def test_file_with_old_modification_time_is_processed(spark, deliver, output, tmp_path):
    df = wide({"country": "XA", "temperature": 5.0})
    deliver(per_day.keep_hourly_trend, output, df.schema, df)
    df.write.parquet(str(tmp_path / "inbox" / "old"))
    for path in (tmp_path / "inbox" / "old").iterdir():
        os.utime(path, (10**9, 10**9))
    deliver(per_day.keep_hourly_trend, output, df.schema)
    assert values(per_day.hourly_trend_table(spark, output).read(), "readings") == [2]
