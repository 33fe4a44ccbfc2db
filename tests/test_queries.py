"""Compare each catalog query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pyarrow as pa
import pytest
from meteospark.queries.catalog import QUERIES, get_reference_sql
from meteospark.session import run_concurrently
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, name):
    query = QUERIES[name]
    data_dirs = (
        [small_dir, awkward_dir]
        if name == "hourly_load"
        else [small_dir, awkward_dir, empty_dir]
    )
    results = run_concurrently(
        spark, (lambda path=path: query(spark, path).toArrow() for path in data_dirs)
    )
    for path, result in zip(data_dirs, results):
        assert_same_rows(result, run_sql(get_reference_sql(query), path))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "other",
    [
        {"x": [1.0, 2.000001]},
        {"x": [1.0, None]},
        {"x": [1.0, 2.0, 2.0]},
        {"x": [1.0]},
        {"x": [1, 2]},
        {"y": [1.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [2.0, 1.0]}), pa.table(other))
