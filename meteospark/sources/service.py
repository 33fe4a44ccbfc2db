"""Live and recorded sources of weather API responses."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteospark.functions.times import EPOCH, time_literal
from meteospark.operators.polls import get_first_responses
from meteospark.scaling.ordering import with_position
from meteospark.schemas import RESPONSES_SCHEMA
from meteospark.session import register_module_by_value

register_module_by_value(__name__)

# Query parameters for the location and the API key.
PLACE_PARAMETER = "q"
KEY_PARAMETER = "appid"

TIMEOUT_SECONDS = 30


class ResponseSource(Protocol):
    """Interface for fetching weather API responses by location."""

    def answer(self, requests: DataFrame, api_key: str) -> DataFrame:
        """Add ``polled_at``, ``ingest_seq``, ``status`` and ``body`` to requests, once per poll in the source."""


@dataclass(frozen=True)
class RecordedService:
    """Replays every poll in a table of recorded responses. Requests without a recorded response are dropped."""

    replies: DataFrame

    def answer(self, requests: DataFrame, api_key: str) -> DataFrame:
        """Return the first recorded response for each request in each poll."""
        return get_first_responses(self.replies, "ingest_seq", "status", "body").join(
            requests, "request_id"
        )


def http_get(url: str) -> tuple[int, str | None]:
    """Send a GET request and return its status and body. The body is None for HTTP errors."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        with error:
            return error.code, None


@dataclass(frozen=True)
class LiveService:
    """Polls the API once over HTTP from the executors, with at most ``tasks * threads`` concurrent requests.

    A response's ``ingest_seq`` is the poll time in epoch microseconds plus the request's rank, so it follows
    request order rather than the nondeterministic order in which responses arrive.
    """

    url: str
    polled_at: datetime
    tasks: int = 4
    threads: int = 8
    get: Callable[[str], tuple[int, str | None]] = http_get

    def answer(self, requests: DataFrame, api_key: str) -> DataFrame:
        """Return the API responses. Each evaluation resends the requests, so materialize the result before reuse."""

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    responses = list(
                        pool.map(
                            lambda place: self._ask(place, api_key),
                            batch["place"].to_pylist(),
                        )
                    )
                    batch_with_status = batch.append_column(
                        "status",
                        pa.array([status for status, _ in responses], pa.int32()),
                    )
                    yield batch_with_status.append_column(
                        "body", pa.array([body for _, body in responses], pa.string())
                    )

        numbered_df = with_position(requests, "request_id").repartition(self.tasks)
        responses_df = numbered_df.mapInArrow(
            fetch_responses,
            StructType(
                [
                    *numbered_df.schema,
                    RESPONSES_SCHEMA["status"],
                    RESPONSES_SCHEMA["body"],
                ]
            ),
        )
        ingest_seq = F.col("position") + (self.polled_at - EPOCH) // timedelta(
            microseconds=1
        )
        return responses_df.withColumns(
            {"polled_at": time_literal(self.polled_at), "ingest_seq": ingest_seq}
        )

    def _ask(self, place: str, api_key: str) -> tuple[int | None, str | None]:
        """Query one location, returning ``(None, None)`` on any exception. Errors are discarded as they may leak the API key."""
        try:
            return self.get(
                f"{self.url}?{urlencode({PLACE_PARAMETER: place, KEY_PARAMETER: api_key})}"
            )
        except Exception:
            return None, None
