"""Spark session setup, shuffle tuning, checkpointing and concurrent actions."""

import atexit
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from math import ceil
from threading import Lock, current_thread
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Parquet decompresses to several times its size, so this gives tasks of a few hundred megabytes.
STORED_BYTES_PER_SHUFFLE_PARTITION = 64 << 20
# Narrow records expand much more: 12 bytes on disk become several hundred in a task's hash
# tables and sort buffers. This caps the on-disk bytes of such records per task.
RECORD_BYTES_PER_TASK = 8 << 20
# A post-shuffle task buffers its records several times: to deduplicate, join and sort.
PARTITIONS_PER_RECORD_TASK = 2
# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_SHUFFLE_PARTITIONS = 200_000

# Static configs, fixed at startup, so they only apply to a session that ``build_session`` creates.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more distinct stages than the default codegen cache of 100 classes can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if not already set by the cluster or spark-submit. Results do not depend on them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters can skip Parquet pages.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Compared with the measured size of a finished shuffle, not with an estimate.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Cleaning a megabyte costs far more than opening a file, so small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
}

_PARTITIONS = "spark.sql.shuffle.partitions"
# With adaptive query execution (AQE), this overrides the option above as the initial count.
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# These keys record each option's last auto-tuned value, so user overrides can be detected.
_AUTO_TUNED_CONF_KEYS = {
    _PARTITIONS: "spark.cohortkit.shuffle.partitions",
    _INITIAL_PARTITIONS: "spark.cohortkit.shuffle.initialPartitions",
}
# Applied when the input exceeds ``RECORD_BYTES_PER_TASK``, unless already set on the session.
_RECORD_TASK_SIZES = {
    # Partial aggregation runs in the scan task, which builds a hash table over its whole input.
    "spark.sql.files.maxPartitionBytes": RECORD_BYTES_PER_TASK,
    # Records are larger in a shuffle than in Parquet, so this coalesces only small partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": RECORD_BYTES_PER_TASK,
}
# Spark estimates the size of a catalog table without statistics as Long.MaxValue.
_UNKNOWN_BYTES = 1 << 60
_ASSUMED_FILE_BYTES = 128 << 20

_ACTION_THREAD_PREFIX = "cohortkit-action"

_checkpoint_setup_lock = Lock()
_shuffle_sizing_lock = Lock()


def build_session(
    app_name: str = "cohortkit", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the batch and streaming jobs, or reuse the running one."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the largest input, unless the user has set it.

    AQE coalesces small partitions, but cannot split oversized ones in an aggregation.
    """
    required_partitions = shuffle_partitions(
        input_bytes, spark.sparkContext.defaultParallelism
    )
    with _shuffle_sizing_lock:
        _increase_unless_overridden(spark, _PARTITIONS, required_partitions)
        if spark.conf.get(_INITIAL_PARTITIONS, None):
            _increase_unless_overridden(
                spark, _INITIAL_PARTITIONS, int(spark.conf.get(_PARTITIONS))
            )


def tune_record_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Scale scan and shuffle parallelism with the input size to keep task sizes bounded.

    ``spark.sql.shuffle.partitions`` is left unchanged and is the minimum initial partition count.
    """
    if record_task_count(input_bytes) <= 1:
        return
    required_partitions = record_task_count(PARTITIONS_PER_RECORD_TASK * input_bytes)
    with _shuffle_sizing_lock:
        for option, size_bytes in _RECORD_TASK_SIZES.items():
            if spark.conf.get(option, None) is None:
                spark.conf.set(option, size_bytes)
        if required_partitions > int(spark.conf.get(_PARTITIONS)):
            _increase_unless_overridden(spark, _INITIAL_PARTITIONS, required_partitions)


def _increase_unless_overridden(spark: SparkSession, option: str, least: int) -> None:
    current_value = spark.conf.get(option, None)
    if current_value == spark.conf.get(_AUTO_TUNED_CONF_KEYS[option], None):
        for key in (option, _AUTO_TUNED_CONF_KEYS[option]):
            spark.conf.set(key, max(least, int(current_value or 0)))


def with_tuned_shuffles(table: DataFrame) -> DataFrame:
    """Tune shuffle partitions for a table just read from files or a catalog, and return it."""
    tune_shuffle_partitions(table.sparkSession, table_bytes(table))
    return table


def with_tuned_tasks(df: DataFrame) -> DataFrame:
    """Tune scan and shuffle partitions for a newly read table of narrow records, and return it."""
    spark = df.sparkSession
    size_bytes = table_bytes(df)
    tune_shuffle_partitions(spark, size_bytes)
    tune_record_tasks(spark, size_bytes)
    return df


def table_bytes(table: DataFrame) -> int:
    """Estimate the on-disk size of a table just read from files or a catalog."""
    size_bytes = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        size_bytes
        if size_bytes < _UNKNOWN_BYTES
        else len(table.inputFiles()) * _ASSUMED_FILE_BYTES
    )


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Return a partition count that uses every core and keeps each task within memory."""
    partitions_by_size = ceil(input_bytes / STORED_BYTES_PER_SHUFFLE_PARTITION)
    return max(cores, min(partitions_by_size, MAX_SHUFFLE_PARTITIONS))


def record_task_count(input_bytes: int) -> int:
    """Return the number of tasks needed for ``input_bytes`` of records on disk."""
    return min(ceil(input_bytes / RECORD_BYTES_PER_TASK), MAX_SHUFFLE_PARTITIONS)


def session_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    with _shuffle_sizing_lock:
        return int(spark.conf.get(_PARTITIONS))


@contextmanager
def using_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    The block holds the shuffle sizing lock, so it should be short and must not open a table.
    """
    with _shuffle_sizing_lock:
        previous_value = spark.conf.get(_PARTITIONS, None)
        spark.conf.set(_PARTITIONS, count)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_PARTITIONS)
            else:
                spark.conf.set(_PARTITIONS, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_root and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_root or _temporary_folder())
        return sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cohortkit-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones use idle executors.

    The first failure cancels the jobs of all other actions and is raised once they have stopped.
    Nested calls run their actions sequentially instead of creating another thread pool.
    """
    if current_thread().name.startswith(_ACTION_THREAD_PREFIX):
        return [action() for action in actions]
    sc = spark.sparkContext
    job_tag = f"{_ACTION_THREAD_PREFIX}-{uuid4().hex}"

    def run_tagged(action: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS, _ACTION_THREAD_PREFIX) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tagged), action)
            for action in actions
        ]
        try:
            for future in wait(futures, return_when=FIRST_EXCEPTION).done:
                future.result()
            return [future.result() for future in futures]
        finally:
            # An action may be between two of its jobs, so cancelling once is not enough.
            while running := [
                future for future in futures if not (future.cancel() or future.done())
            ]:
                sc.cancelJobsWithTag(job_tag)
                wait(running, timeout=0.1)
