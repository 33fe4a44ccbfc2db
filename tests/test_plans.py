"""Tests for the query plan properties that the jobs need to scale on a cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from meteospark import session
from meteospark.operators.distributions import box_stats
from meteospark.operators.extremes import (
    hottest_observation,
    materialize_extremes,
    windiest_observation,
)
from meteospark.operators.series import rolling_temperature
from meteospark.plans.reports import chart_datasets
from meteospark.queries.catalog import QUERIES
from meteospark.scaling.joins import lookup_join
from meteospark.scaling.partitions import repartition_for_fanout, requires_shuffle
from meteospark.schemas import WIDE_SCHEMA
from meteospark.sources.extracts import read_wide
from tests import builders
from tests.builders import NOON, replies, values
from tests.comparison import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_analysis_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(QUERIES["avg_temperature"](spark, small_dir))
    assert (
        "ReadSchema: struct<observation_time:timestamp_ntz,city_name:string,temperature:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(observation_time", plan)
    assert "GreaterThan(temperature,40.0)" in get_query_plan(
        QUERIES["temperature_spikes"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["flatten_payload", "payloads_to_metrics", "current_conditions"]
)
def test_filters_do_not_duplicate_json_parsing(spark, small_dir, name):
    plan = get_query_plan(QUERIES[name](spark, small_dir).dropna())
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)
    assert "Python" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        QUERIES["hottest_observation"](spark, small_dir)
    )
    assert "row_number(), 3, Partial" in get_query_plan(
        QUERIES["daily_hottest_cities"](spark, small_dir)
    )


def count_last_shuffle_rows(df):
    """Execute ``df`` and return the number of records written by its last shuffle. The plan must not branch."""
    df.collect()
    stage = (
        df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    return stage.plan().metrics().apply("shuffleRecordsWritten").value()


def test_rolling_window_shuffles_no_duplicates_and_replicates_only_alternate_days():
    readings = [
        {"observation_time": NOON + timedelta(days=day), "temperature": 5.0}
        for day in range(30)
    ]
    assert (
        count_last_shuffle_rows(rolling_temperature(builders.wide(*readings * 5)))
        == 30 + 15
    )


def test_repartition_for_fanout_uses_all_shuffle_partitions_unless_input_is_small(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 40})
    assert [
        repartition_for_fanout(spark.range(size), "id").rdd.getNumPartitions()
        for size in (10, 10**6)
    ] == [1, 40]


def test_lookup_join_broadcasts_full_table_only_when_small(spark, configure):
    df = spark.range(10**6).selectExpr("id % 5000 AS key")
    lookup_df = spark.range(5000).toDF("key")
    assert not requires_shuffle(lookup_join(df, lookup_df, "key"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert requires_shuffle(lookup_join(df, lookup_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_regular_join_and_balances_partitions(
    spark, configure, how
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": False})
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(0, 24_000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(20_000).selectExpr("int(id) AS key", "-id AS label")
    joined_df = lookup_join(df, lookup_df, "key", how=how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) <= 3000
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark, "anything")


def with_row_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts its rows as they are computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_box_plot_scans_once_and_dashboard_scans_three_times(
    spark, small_dir, configure, settings
):
    configure(settings)
    row_count = read_wide(spark, small_dir).count()
    wide_df, rows_read = with_row_counter(read_wide(spark, small_dir))
    box_stats(wide_df).collect()
    assert rows_read.value == row_count
    rows_read.value = 0
    chart_datasets(wide_df).as_one_table().toArrow()
    assert rows_read.value == 3 * row_count


def test_hottest_and_windiest_observations_share_one_scan(spark, small_dir):
    source_df = read_wide(spark, small_dir)
    wide_df, rows_read = with_row_counter(source_df)
    extremes_df = materialize_extremes(wide_df)
    for analysis in (hottest_observation, windiest_observation):
        assert analysis(extremes_df).collect() == analysis(source_df).collect()
    assert rows_read.value == source_df.count()


def test_large_lookup_join_scans_input_once_and_splits_skewed_partition(
    spark, configure
):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        {
            **NO_BROADCAST,
            **{f"spark.sql.adaptive.{name}": "10k" for name in size_configs},
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 7) AS key", "id"
    )
    df, rows_read = with_row_counter(skewed_df)
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    totals_df = lookup_join(df, lookup_df, "key").groupBy("key").agg(F.sum("id"))
    assert len(totals_df.collect()) == 20_001
    assert rows_read.value == 60_000
    assert "skew=true" in get_query_plan(totals_df)
