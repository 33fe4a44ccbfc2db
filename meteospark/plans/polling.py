"""Poll the weather API for each requested location and write the responses to the inbox for ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteospark.operators.payloads import HTTP_OK
from meteospark.schemas import RESPONSES_SCHEMA, REQUESTS_SCHEMA, STRING, schema_of
from meteospark.sources.files import Folder
from meteospark.sources.service import ResponseSource

# Cities to poll when none are specified.
DEFAULT_CITIES = ("Milan", "Bologna", "Cagliari", "Rome", "Turin", "Naples", "Genova")

LANDED_RESPONSE_SCHEMA = StructType([*RESPONSES_SCHEMA, *schema_of(place=STRING)])


def build_city_requests(
    spark: SparkSession,
    cities: Sequence[str] = DEFAULT_CITIES,
    country_code: str | None = None,
) -> DataFrame:
    """Build requests for a short list of cities in one country. For long lists, prefer a stored table."""
    return spark.createDataFrame(
        [(i, city, country_code) for i, city in enumerate(cities, start=1)],
        REQUESTS_SCHEMA,
    )


def fetch_responses(
    requests_df: DataFrame, source: ResponseSource, api_key: str | None
) -> DataFrame:
    """Fetch responses for all requests with a non-null city, including failed responses."""
    if not api_key:
        raise ValueError("the access key of the weather service is missing")
    place_expr = "concat_ws(',', city, country_code) AS place"
    places_df = requests_df.filter("city IS NOT NULL").selectExpr(
        "request_id", "city", place_expr
    )
    return source.answer(places_df, api_key).selectExpr(*LANDED_RESPONSE_SCHEMA.names)


def poll(
    requests_df: DataFrame, source: ResponseSource, api_key: str | None, inbox_path: str
) -> list[str]:
    """Write successful responses to one inbox subdirectory per poll and return the new directory names.

    Each directory is published atomically, and polls that already have one are skipped. Failed requests are dropped.
    """
    poll_name_expr = "'poll_' || translate(string(polled_at), ' .-:', '__') AS poll"
    responses_df = (
        fetch_responses(requests_df, source, api_key)
        .filter(F.col("status") == HTTP_OK)
        .selectExpr("*", poll_name_expr)
    )
    inbox = Folder(requests_df.sparkSession, inbox_path)
    new_responses_df = responses_df.filter(~F.col("poll").isin(inbox.find("poll_*")))
    with inbox.staged(
        new_responses_df.hint("rebalance", "poll"), "poll"
    ) as staged_dirs:
        for poll_name, staged_dir in staged_dirs.items():
            inbox.move(staged_dir, poll_name)
    return list(staged_dirs)


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from an inbox or a single poll directory."""
    return (
        spark.read.schema(LANDED_RESPONSE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
