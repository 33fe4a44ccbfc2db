from __future__ import annotations

from datetime import timedelta

import pytest

from meteospark.operators.payloads import ParseOptions
from meteospark.operators.star import to_facts, to_records
from meteospark.plans import maintenance
from meteospark.schemas import CITIES_SCHEMA, FACTS_SCHEMA, LANDING_SCHEMA
from meteospark.sources.tables import VersionedTable
from tests.builders import NOON, landing, replies, table, sorted_values, values, wide
from tests.comparison import assert_same_rows

LATER = NOON + timedelta(days=3)


def test_backfill_is_idempotent(warehouse):
    warehouse.import_tables(facts=to_facts(to_records(landing({}))))
    landing_df = landing(
        {}, {"ingest_seq": 1}, {"ingest_seq": 1}, {"temperature": None}
    )
    assert values(maintenance.backfill_facts(warehouse, landing_df), "ingest_seq") == [
        1
    ]
    assert values(maintenance.backfill_facts(warehouse, landing_df), "ingest_seq") == []
    assert sorted_values(warehouse.facts.read(), "ingest_seq") == [0, 1]


def test_in_place_relabelling_is_idempotent(warehouse):
    warehouse.wide.replace(
        wide(
            {"temperature": 5.0},
            {"city_id": 2, "city_name": "Other", "temperature": 6.0},
        )
    )
    batch_df = landing({"city_name": "New"})
    assert (
        maintenance.relabel_wide(
            warehouse.wide.read(), batch_df, warehouse.wide
        ).count()
        == 1
    )
    assert (
        maintenance.relabel_wide(
            warehouse.wide.read(), batch_df, warehouse.wide
        ).count()
        == 0
    )
    assert sorted_values(warehouse.wide.read(), "city_name", "temperature") == [
        ("New", 5.0),
        ("Other", 6.0),
    ]


def test_coordinate_repair_is_idempotent(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), LANDING_SCHEMA)
    cities_df = table(
        CITIES_SCHEMA, [{"city_id": 1, "latitude": 45.0, "longitude": 9.0}]
    )
    landing_df = landing(
        {"latitude": 9.0, "longitude": 45.0},
        {"city_id": None, "latitude": 9.0, "longitude": 45.0},
    )
    assert maintenance.repair_coordinates(landing_df, cities_df, target).count() == 1
    assert maintenance.repair_coordinates(target.read(), cities_df, target).count() == 0
    assert sorted_values(target.read(), "ingest_seq", "latitude", "temperature") == [
        (0, 45.0, 280.0),
        (1, 9.0, 280.0),
    ]


def test_repaired_temperatures_are_stored_with_all_other_columns(warehouse):
    maintenance.repair_temperatures(
        wide({"temperature": -273.15, "temp_min": 290.0, "temp_max": 150.0}),
        warehouse.wide,
    )
    assert_same_rows(
        warehouse.wide.read().drop("obs_date"),
        wide({"temp_min": 16.85, "temp_max": 150.0}),
    )


@pytest.mark.parametrize(
    ("update", "count"),
    [
        (maintenance.update_daily_summary, "readings"),
        (maintenance.update_daily_coverage, "row_count"),
    ],
)
def test_summary_rerun_overwrites_only_days_in_input(tmp_path, update, count):
    update(wide({}, {"observation_time": LATER}), str(tmp_path))
    summary_table = update(wide(*[{"observation_time": LATER}] * 3), str(tmp_path))
    assert sorted_values(summary_table.read(), "day", count) == [
        (NOON.date(), 1),
        (LATER.date(), 3),
    ]
