"""Spark session setup, checkpointing, task sizing and concurrent job execution."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
MAX_TASKS = 200_000
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()
_settings_lock = threading.Lock()
_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("nextread").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which is accessible to all executors."""
    context = spark.sparkContext
    with _folder_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or _create_local_folder(context.master)
            )
        return context.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="nextread-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/tables-{uuid.uuid4().hex}"


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a setting until the last thread exits this context, unless the session already configures it."""
    with _settings_lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        is_managed = ref_counts[name] > 0 or spark.conf.get(name, None) is None
        if is_managed:
            ref_counts[name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                ref_counts[name] -= 1
                if not ref_counts[name]:
                    spark.conf.unset(name)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write in this context, unless the session overrides it.

    The files are unused once the table is written, but would otherwise remain until the next full garbage collection.
    """
    return default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    with shuffle_cleanup(frame.sparkSession):
        # A DataFrame reads the cleanup setting at creation, so create a new one inside the context.
        return frame.select("*").checkpoint()


def write_parquet(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new folder, using Zstandard compression unless the session configures a codec."""
    spark = frame.sparkSession
    with shuffle_cleanup(spark):
        frame.write.parquet(
            path,
            partitionBy=partition_by,
            compression=spark.conf.get(CODEC_SETTING, "zstd"),
        )


def stored(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet. Unlike `checkpoint`, this gives accurate size statistics and column pruning.

    Iterative algorithms must use this between iterations: a checkpoint inherits its plan's size estimate, which
    every join multiplies, until computing the estimate alone takes minutes.
    """
    path = new_scratch_path(frame.sparkSession)
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def get_row_count(df: DataFrame) -> int:
    """Return the row count of a stored or checkpointed DataFrame, caching it for later calls."""
    if df not in _row_count_cache:
        _row_count_cache[df] = df.count()
    return _row_count_cache[df]


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Estimate the task count for a stage whose compute cost is much higher than its input size suggests."""
    return min(
        max(
            spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
        ),
        MAX_TASKS,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
