"""Streaming version of the hourly load: each newly landed poll is merged into the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meteospark.plans.loading import load_batch
from meteospark.sources.warehouse import Warehouse
from meteospark.streaming.inbox import build_foreach_batch_writer


def load_stream(
    replies: DataFrame, root: str, zone: str = "UTC", store_wide: bool = True
) -> DataStreamWriter:
    """Load a stream of API responses into the warehouse at ``root``.

    The tables are the only state, and there is no watermark: late and duplicate readings are all kept. A micro-batch
    with no valid responses writes its rejected records and the stream continues.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(
            Warehouse(batch.sparkSession, root),
            batch,
            f"stream-{batch_id}",
            zone,
            store_wide,
        )

    return build_foreach_batch_writer(replies, root, process_batch)
