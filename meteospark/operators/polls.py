"""Metrics on the weather API's responses to the request list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.parsing import json_type_name
from meteospark.operators.payloads import (
    HTTP_OK,
    JSON_PATHS,
    with_document,
    with_typed_values,
)
from meteospark.scaling.joins import lookup_join
from meteospark.scaling.partitions import spread
from meteospark.session import materialize

# HTTP statuses that get their own count column.
COUNTED_STATUSES = {"succeeded": HTTP_OK, "not_found": 404, "throttled": 429}

# The children of a JSON object or array as (path, value) structs; null for any other JSON value.
_JSON_CHILDREN_SQL = r"""
    coalesce(
        transform(
            map_entries(try_variant_get(value, '$', 'map<string, variant>')),
            it -> struct(
                path || IF(it.key RLIKE r'\A\w+\z', IF(path = '', '', '.') || it.key, '["' || it.key || '"]') AS path,
                it.value AS value)),
        transform(
            try_variant_get(value, '$', 'array<variant>'),
            (it, place) -> struct(path || '[' || place || ']' AS path, it AS value)))"""

# Nesting levels flattened by the first pass (enough for typical responses) and by each subsequent pass.
_FIRST_LEVELS, _FURTHER_LEVELS = 4, 16


def get_first_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the first ingested response for each poll and request."""
    first_response = F.expr(
        f"min_by(struct({', '.join(columns)}), ingest_seq) AS reply"
    )
    return (
        responses.groupBy("polled_at", "request_id")
        .agg(first_response)
        .select("polled_at", "request_id", "reply.*")
    )


def poll_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the listed requests that succeeded, failed, were throttled or went unanswered in each poll.

    The unanswered count is derived from the size of the request list to avoid a cross join of polls and requests.
    """
    statuses = responses.groupBy("polled_at", "request_id").agg(
        F.min_by("status", "ingest_seq").alias("status")
    )
    flagged = statuses.join(
        requests.selectExpr("request_id", "true AS listed"), "request_id", "left"
    )
    counts = flagged.groupBy("polled_at").agg(
        F.expr("count(status) FILTER (WHERE listed) AS answered"),
        *(
            F.expr(f"count_if(listed AND status = {status}) AS {name}")
            for name, status in COUNTED_STATUSES.items()
        ),
    )
    return counts.withColumn(
        "expected", requests.selectExpr("count(*)").scalar()
    ).selectExpr(
        "polled_at",
        "expected",
        *COUNTED_STATUSES,
        f"answered - {' - '.join(COUNTED_STATUSES)} AS other_errors",
        "expected - answered AS unanswered",
        "try_divide(succeeded, expected) AS success_share",
    )


def request_resolution(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the city each request last resolved to and the number of requests that resolve to that city."""
    parsed = with_typed_values(spread(responses), ["city_id", "city_name"]).select(
        "request_id", "ingest_seq", "typed.*"
    )
    latest = (
        parsed.filter("city_id IS NOT NULL")
        .distinct()
        .groupBy("request_id")
        .agg(
            F.count("*").alias("replies"),
            F.expr("max_by(struct(city_id, city_name), ingest_seq) AS answer"),
        )
    )
    resolved = materialize(
        requests.join(latest, "request_id", "left").selectExpr(
            "request_id", "city AS requested", "replies", "answer.*"
        )
    )
    requests_per_city = materialize(resolved.groupBy("city_id").count())
    return lookup_join(resolved, requests_per_city, "city_id", how="left").selectExpr(
        "request_id",
        "requested",
        "coalesce(replies, 0) AS replies",
        "city_id",
        "city_name",
        "requested <> city_name AS name_differs",
        "coalesce(count, 0) AS sharing_requests",
    )


def reply_field_profile(responses: DataFrame) -> DataFrame:
    """Profile each JSON path and type: occurrence count, first and last poll seen, and whether the load reads it.

    Use this to detect schema drift such as new fields or type changes. Every scalar and every empty object or array
    is counted, at any depth and array index.
    """
    documents = with_document(spread(responses)).selectExpr(
        "'' AS path",
        "IF(is_object, try_variant_get(document, '$[0]'), NULL) AS value",
        "1L AS replies",
        "polled_at AS first_seen",
        "polled_at AS last_seen",
    )
    passes = [_explode_json_fields(documents, _FIRST_LEVELS)]
    while not (nested := passes[-1].filter("rest IS NOT NULL")).isEmpty():
        passes.append(
            _explode_json_fields(
                nested.withColumn("value", F.parse_json("rest")), _FURTHER_LEVELS
            )
        )
    fields = reduce(DataFrame.unionByName, passes).filter("rest IS NULL AND path <> ''")
    return _aggregate_field_occurrences(fields, "path", "kind").withColumn(
        "loaded", F.col("path").isin(*JSON_PATHS.values())
    )


def _explode_json_fields(df: DataFrame, max_depth: int) -> DataFrame:
    """Flatten JSON values up to ``max_depth`` and count the fields. Deeper content is kept as JSON text in ``rest``."""
    for _ in range(max_depth):
        children_sql = f"transform(array({_JSON_CHILDREN_SQL}), inner -> IF(size(inner) > 0, inner, array(struct(path, value))))[0]"
        df = df.selectExpr(
            "replies", "first_seen", "last_seen", f"inline({children_sql})"
        )
    remaining_json = F.expr(
        "IF(kind IN ('object', 'list') AND length(to_json(value)) > 2, to_json(value), NULL)"
    )
    fields = df.withColumn("kind", F.expr(json_type_name("value"))).withColumn(
        "rest", remaining_json
    )
    return materialize(_aggregate_field_occurrences(fields, "path", "kind", "rest"))


def _aggregate_field_occurrences(fields: DataFrame, *keys: str) -> DataFrame:
    return fields.groupBy(*keys).agg(
        F.sum("replies").alias("replies"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
