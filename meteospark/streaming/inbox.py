"""Stream incoming Parquet files and replay stored tables as file streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from meteospark.session import new_scratch_path, scratch_scope
from meteospark.sources.files import Folder

_CHECKPOINT = "_checkpoint"
_STARTED_MARKER = "_STREAMED"


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, reading at most ``max_files`` per micro-batch.

    Overrides ``maxFileAge`` because by default Spark skips files a week older than the newest one it has seen.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(inbox_path)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an unstarted stream writer that passes each micro-batch and its ID to ``process_batch``.

    After a restart, the last batch may be reprocessed with the same ID. The checkpoint is stored in the output
    directory. Resuming without it raises an error, because IDs would reset and new batches would look already processed.
    """
    output_dir = Folder(stream_df.sparkSession, output_path)
    if output_dir.has(_STARTED_MARKER) and not output_dir.has(f"{_CHECKPOINT}/offsets"):
        raise RuntimeError(
            f"the checkpoint of {output_path} is gone; put it back or start over in a new folder"
        )

    def mark_started_and_process(batch_df: DataFrame, batch_id: int) -> None:
        output_dir.touch(_STARTED_MARKER)
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(mark_started_and_process).option(
        "checkpointLocation", output_dir / _CHECKPOINT
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, process all available files, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_chunks: int = 3,
) -> None:
    """Replay historical rows through a streaming query in ingestion order, split into similarly sized chunks.

    The query stops after each chunk and resumes from its checkpoint for the next.
    """
    inbox_dir = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "inbox"))
    boundaries = df.approxQuantile(
        "ingest_seq", [i / num_chunks for i in range(1, num_chunks)], 0.01
    )
    chunk_id_expr = sum(
        ((F.col("ingest_seq") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    with inbox_dir.staged(
        df.withColumn("delivery", chunk_id_expr), "delivery"
    ) as staged_dirs:
        writer = build_writer(read_inbox(df.sparkSession, inbox_dir.path, df.schema))
        for chunk_id in sorted(staged_dirs, key=int):
            inbox_dir.move(staged_dirs[chunk_id], f"delivery_{chunk_id}")
            run_available_now(writer)
