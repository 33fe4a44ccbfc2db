"""Spark session setup, shared scratch space and concurrent submission of independent Spark jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meteospark.sources.files import Folder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark records only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression often takes longer than the query itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cleans up scratch tables created in the current scope. If unset, they persist until the application exits.
_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, which affects performance but not results."""
    builder = SparkSession.builder.appName("meteospark").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_spark_conf(rows: DataFrame, conf: Mapping[str, str | int]) -> DataFrame:
    """Bind a DataFrame to a cloned session with configuration overrides, so other jobs are unaffected."""
    spark = rows.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, rows._jdf.logicalPlan()),
        cloned_session,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="meteospark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so its partitioning and order survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table has accurate size statistics. Joins therefore broadcast it exactly when it
    is small enough, and otherwise use a plain shuffle join whose skewed partitions adaptive execution can split.
    The table is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    return _write_scratch_table(rows, _scratch_exit_stack.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that ``materialize`` writes within this context when it exits.

    Results must be saved before then. The yielded function materializes a DataFrame in the outer scope instead.
    """
    outer_stack = _scratch_exit_stack.get()
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _scratch_exit_stack.reset, _scratch_exit_stack.set(exit_stack)
        )
        yield lambda rows: _write_scratch_table(rows, outer_stack)


def _write_scratch_table(rows: DataFrame, exit_stack: ExitStack | None) -> DataFrame:
    shared_dir = Folder(rows.sparkSession, get_shared_dir(rows.sparkSession))
    path = shared_dir / shared_dir.temporary("table", exit_stack)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
