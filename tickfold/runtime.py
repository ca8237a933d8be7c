"""Spark session setup, shared checkpoint storage and task sizing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default per-task limits. Override each with the Spark config ``spark.tickfold.<name>``.
TASK_LIMITS = {
    "broadcastBytes": 64 * 2**20,
    "barsPerTask": 1_000_000,
    "requestsPerLane": 2000,
    "membersPerBlock": 512,
    "symbolsPerTile": 4096,
    "rowsPerShard": 131_072,
    "regionBytes": 32 * 2**20,
    "waveBytesPerCore": 4 * 2**30,
}
# A thread's scratch scope ID is stored in a Spark local property, which its child threads inherit.
_SCOPE_PROPERTY = "tickfold.scratchScope"
_CHECKPOINT_PATHS_BY_SCOPE: dict[str, list[str]] = {}
_CACHED_DFS_BY_SCOPE: dict[str, list[DataFrame]] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the launcher's setting is used."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # A symbol's full daily history should fit in the window operator's in-memory buffer.
        "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
        # The jobs build many small plans, and these settings reduce planning and codegen overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    builder = SparkSession.builder.appName("tickfold").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path for a run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tickfold-{uuid.uuid4().hex}"


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI using Spark's Hadoop configuration."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to Parquet under the application's checkpoint directory and read it back.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and has accurate size statistics. A checkpoint
    keeps the plan's size estimate, whose digit count would double with each iteration of a join loop. The files
    remain until they are released or the enclosing :func:`scratch_scope` exits.
    """
    get_checkpoint_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    path = f"{sc.getCheckpointDir()}/steps/{uuid.uuid4().hex}"
    _CHECKPOINT_PATHS_BY_SCOPE.get(sc.getLocalProperty(_SCOPE_PROPERTY), []).append(
        path
    )
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    materialized_df._step_folder = path
    return materialized_df


def release_step(step_df: DataFrame | None) -> None:
    """Delete the files that :func:`materialize_step` wrote for ``step_df``. Call only after its last read.

    This is a no-op for any other DataFrame, including one derived from a materialized step.
    """
    if step_df is not None and (path := vars(step_df).pop("_step_folder", None)):
        _delete_step_files(step_df.sparkSession, path)


def replace_step(previous_df: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the next state of a loop, then release ``previous_df``."""
    materialized_df = materialize_step(rows)
    release_step(previous_df)
    return materialized_df


def keep_in_place(rows: DataFrame) -> DataFrame:
    """Eagerly persist ``rows`` to executor disks, preserving partitioning. Lost blocks are recomputed.

    The data stays persisted until the enclosing :func:`scratch_scope` exits or, without one, until the session ends.
    """
    _CACHED_DFS_BY_SCOPE.get(
        rows.sparkSession.sparkContext.getLocalProperty(_SCOPE_PROPERTY), []
    ).append(rows)
    rows.persist(StorageLevel.DISK_ONLY).count()
    return rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's intermediate results on exit, even on error. Write or collect results inside the block.

    Scopes can be nested. Each covers its own thread and the actions it launches with :func:`run_concurrently`,
    but never another thread's intermediate results.
    """
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    (
        parent_scope_id,
        _CHECKPOINT_PATHS_BY_SCOPE[scope_id],
        _CACHED_DFS_BY_SCOPE[scope_id],
    ) = (sc.getLocalProperty(_SCOPE_PROPERTY), [], [])
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope_id)
        for df in _CACHED_DFS_BY_SCOPE.pop(scope_id):
            df.unpersist()
        for path in _CHECKPOINT_PATHS_BY_SCOPE.pop(scope_id):
            _delete_step_files(spark, path)


def _delete_step_files(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, such as a multi-pass fit. Lost cache blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class PortableBroadcast:
    """Broadcast a bounded-size value with cloudpickle, so its classes need not be installed on the executors."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The deserialized value, for use inside a task."""
        return cloudpickle.loads(self._pickled.value)

    def release(self) -> None:
        """Destroy the broadcast. Call only when no job needs the value any more."""
        self._pickled.destroy()


class WorkerSingleton:
    """An object built once per Python worker from bounded-size arguments and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *args: Any):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    @property
    def value(self) -> Any:
        """The worker's lazily initialized instance, for use inside a task."""
        worker_cache = self._slot.value
        if "built" not in worker_cache:
            factory, args = cloudpickle.loads(worker_cache["recipe"])
            worker_cache["built"] = factory(*args)
        return worker_cache["built"]


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as coefficients, and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def get_task_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a limit, falling back to its default in :data:`TASK_LIMITS`."""
    return int(spark.conf.get(f"spark.tickfold.{name}", str(TASK_LIMITS[name])))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def spread(rows: DataFrame) -> DataFrame:
    """Ensure scanned ``rows`` have at least one partition per core. Only inputs with few files need a shuffle."""
    n_cores = core_count(rows.sparkSession)
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return a partition count for a CPU-bound stage, which AQE would otherwise coalesce because its data is small.

    Increasing ``waves`` (tasks per core) balances the load when groups vary in cost.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(waves * core_count(spark), shuffle_partitions)


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run a Spark action for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
