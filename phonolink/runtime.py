"""Spark session setup, shared scratch storage and job execution utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phonolink.sources.files import HadoopFiles, literal_path

Item = TypeVar("Item")
Result = TypeVar("Result")

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every change seen, so it is too large for the JVM heap.
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Redact the 64-byte HMAC key blocks from printed and logged query plans.
    "spark.sql.redaction.string.regex": "0x[0-9A-F]{128}",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 4_000_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each table written by ``materialize`` and still in use to its storage path.
_MATERIALIZED_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TABLES_IN_SCOPE: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")

_PROCESS_UUID = uuid.uuid4().hex
_MANAGED_FOLDERS: set[str] = set()


def build_session(
    app_name: str = "phonolink", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: up to the default parallelism, or more if tasks would be too large."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK),
        n_rows // MAX_ROWS_PER_TASK,
    )


def num_tasks_for_limit(spark: SparkSession, total: float, per_task_limit: int) -> int:
    """Return the smallest multiple of the shuffle partition count that keeps each task under ``per_task_limit``."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * (int(total // (n_partitions * per_task_limit)) + 1)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="phonolink-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    scratch_root = f"{get_checkpoint_dir(spark).rstrip('/')}/phonolink-{_PROCESS_UUID}"
    if scratch_root not in _MANAGED_FOLDERS:
        fs = HadoopFiles(spark)
        fs.make_folder(scratch_root)
        fs.remove_at_exit(scratch_root)
        _MANAGED_FOLDERS.add(scratch_root)
    return f"{scratch_root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for jobs started inside the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so the result survives executor loss.

    This truncates lineage and provides size statistics, which keeps the plans of iterative jobs small. Upstream
    shuffle files are deleted immediately; the table is deleted by ``release_materialized`` or on application exit.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, compression=compression)
    table = spark.read.schema(df.schema).parquet(literal_path(path))
    _MATERIALIZED_TABLES[table] = path
    _TABLES_IN_SCOPE.get([]).append(table)
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _MATERIALIZED_TABLES.pop(table, None):
            HadoopFiles(table.sparkSession).remove_now(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release all tables that the current thread materialized inside the block.

    Yields a function that materializes a DataFrame in the enclosing scope, so it remains readable after the block.
    """
    outer_tables = _TABLES_IN_SCOPE.get([])
    scoped_tables = []

    def materialize_in_outer_scope(df: DataFrame) -> DataFrame:
        materialize(df)
        outer_tables.append(scoped_tables.pop())
        return outer_tables[-1]

    token = _TABLES_IN_SCOPE.set(scoped_tables)
    try:
        yield materialize_in_outer_scope
    finally:
        _TABLES_IN_SCOPE.reset(token)
        release_materialized(*scoped_tables)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitioning and the row order within partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer and that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item in a thread pool. All jobs finish before the first error is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
