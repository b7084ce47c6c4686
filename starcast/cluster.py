"""Cluster utilities: session setup, shared scratch storage, task sizing and concurrent jobs."""

from __future__ import annotations

import atexit
import gc
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources import files

# Approximate minimum size of Spark's file splits and shuffle partitions.
MIN_SPLIT_BYTES = 2 << 20
# When per-row work is expensive, a much smaller partition justifies its own task.
MIN_TASK_BYTES = 64 << 10
# Above this many rows per core, a single step saturates the cluster.
SATURATION_ROWS_PER_CORE = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETUP_LOCK = threading.Lock()
# Scratch folders to delete when the current scratch_scope() exits; unset outside a scope.
_SCRATCH_SCOPE: ContextVar[set[ScratchFolder]] = ContextVar("scratch_scope")


def session_builder(app_name: str = "starcast") -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        }
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session config for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP, "true")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _get_local_folder(spark))
    return sc.getCheckpointDir()


def _get_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="starcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


class ScratchFolder:
    """A uniquely named subfolder of the shared folder, owned by this process."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
        self._scope = _SCRATCH_SCOPE.get(set())
        self._scope.add(self)

    def drop(self) -> None:
        """Delete the folder recursively."""
        filesystem, hadoop_path = files.resolve_path(self._spark, self.path)
        filesystem.delete(hadoop_path, True)
        self._scope.discard(self)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return ScratchFolder(spark, prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits.

    This includes those of the job's concurrent steps, but not those of other jobs in the process.
    """
    folders = set()
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in list(folders):
            folder.drop()


class Checkpoint:
    """An eager checkpoint in the shared folder that preserves partitioning and row order.

    By default, Spark deletes shuffle files and checkpoints only when the driver runs garbage
    collection, so they would accumulate in a long loop without explicit cleanup.
    """

    def __init__(self, rows: DataFrame | RDD):
        self._spark = (
            rows.sparkSession if isinstance(rows, DataFrame) else SparkSession.active()
        )
        get_shared_folder(self._spark)
        if isinstance(rows, DataFrame):
            self.rows = rows.checkpoint()
            checkpointed_rdd = self.rows._jdf.queryExecution().analyzed().rdd()
            self._folder = checkpointed_rdd.getCheckpointFile().get()
            # Force a lineage traversal: Spark only cleans dependencies it has already visited.
            rows.rdd.toDebugString()
            rows.rdd.cleanShuffleDependencies(blocking=True)
        else:
            rows.checkpoint()
            rows.count()
            self.rows = rows
            self._folder = rows.getCheckpointFile()

    def drop(self) -> None:
        """Delete the checkpoint files; ``rows`` can't be read afterwards."""
        filesystem, hadoop_path = files.resolve_path(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)


def checkpoint(rows: DataFrame | RDD) -> Checkpoint:
    """Eagerly checkpoint ``rows``. For a DataFrame, also delete its upstream shuffle files."""
    return Checkpoint(rows)


class ScratchTable:
    """A DataFrame materialized as Parquet in the shared folder.

    The copy survives executor loss, truncates the lineage, and gives the optimizer accurate size
    statistics instead of an estimate that grows with every join.
    """

    def __init__(self, rows: DataFrame):
        self._folder = ScratchFolder(rows.sparkSession, "table")
        with eager_shuffle_cleanup(rows.sparkSession):
            rows.write.parquet(self._folder.path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path
        )

    def drop(self) -> None:
        """Delete the Parquet files; ``rows`` can't be read afterwards."""
        self._folder.drop()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the copy."""
    return ScratchTable(rows).rows


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` and delete it when the ``with`` block exits."""
    table = ScratchTable(rows)
    try:
        yield table.rows
    finally:
        table.drop()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with known size statistics and no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows`` from plan statistics, without a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total source size of ``rows`` is within the auto-broadcast threshold."""
    return (
        estimate_source_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition an input too small for Spark to split, to parallelize expensive per-row work.

    If ``rows`` is the result of a join, pass its input as ``source`` to estimate the size from that.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_source_bytes(rows if source is None else source)
    if not MIN_TASK_BYTES < size_bytes < cores * MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(
        min(cores, math.ceil(size_bytes / MIN_TASK_BYTES)), "line_no"
    )


def compute_task_count(
    n_rows: int, min_rows: float, max_rows: float, cores: int
) -> int:
    """Return a task count that caps tasks at ``max_rows`` and fills ``cores`` if ``min_rows`` allows."""
    return max(
        math.ceil(n_rows / max_rows), min(math.ceil(n_rows / min_rows), cores), 1
    )


@cache
def freeze_imports() -> None:
    """Freeze existing objects so that garbage collection after each task skips imported modules.

    Scanning them takes longer than processing a small block, and a fit runs hundreds of tasks per
    worker. The call is cached per worker because even counting frozen objects traverses them all.
    """
    gc.freeze()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable, *args
) -> Future:
    """Submit ``func`` to the pool with the caller's Spark local properties and scratch scope."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(func), *args
    )


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, workers: int | None = None
) -> list:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently."""
    items = list(items)
    pool = ThreadPoolExecutor(workers or max(len(items), 1))
    try:
        futures = [_submit(pool, spark, func, item) for item in items]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def choose_concurrency(spark: SparkSession, n_rows: int) -> int | None:
    """Return the ``workers`` limit for steps that each shuffle ``n_rows`` rows, or None for no limit.

    Large steps run sequentially: concurrency would save little time and raise shuffle disk usage.
    """
    return (
        1
        if n_rows > SATURATION_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        else None
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def in_background(spark: SparkSession, step: Callable) -> Iterator[Future]:
    """Run ``step`` in a background thread and yield a future for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield _submit(pool, spark, step)
