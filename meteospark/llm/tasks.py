"""Helpers for running Arrow functions in Spark tasks: package distribution and size-bounded batching."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteospark.session import get_shared_dir
from meteospark.sources.files import Folder

Batches = Iterator[pa.RecordBatch]
Schema = StructType | str

# Target bytes of text per slice. Vectorized code needs tens of bytes of memory per input byte.
SLICE_BYTES = 2 << 20

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: Schema,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of rows, without a shuffle."""
    return map_batches(df, lambda batches: map(func, slices(batches, column)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to many small groups per call, passing a batch of complete groups and the group offsets.

    The caller must bound the group size. Keys must be numeric and non-null.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df,
        lambda batches: (
            func(*aligned) for aligned in _align_batches_to_groups(batches, keys)
        ),
        schema,
    )


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches on row boundaries, limiting a text or list column to ``SLICE_BYTES`` plus one row's value."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_nested(values.type)
        sizes = (
            pc.multiply(pc.list_value_length(values), 4)
            if is_list
            else pc.binary_length(values)
        )
        sizes = sizes.fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared directory, once per application.

    Workers can then import it normally and cache parsed vocabularies across tasks, which pickled code could not do.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(path, source)
        folder = Folder(spark, get_shared_dir(spark))
        temp_dir = folder.temporary(_PACKAGE, lifetime=None)
        path = f"{temp_dir}/{temp_dir}.zip"
        folder.create_file(path, buffer.getvalue())
        spark.sparkContext.addPyFile(folder / path)
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no group spans batches, and yield each batch with its group offsets."""
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            offsets = _find_group_offsets(pending, keys)[:-1]
            if offsets[-1]:
                yield pending.slice(0, offsets[-1]), offsets
            batch = pa.concat_batches([pending.slice(offsets[-1]), batch])
        pending = batch
    if pending is not None:
        yield pending, _find_group_offsets(pending, keys)


def _find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.flatnonzero(np.r_[True, key_changed, True])
