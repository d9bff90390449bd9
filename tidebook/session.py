"""Spark session configuration, partition sizing and checkpointing utilities."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidebook.errors import TidebookError

TASK_CELLS_SETTING = "spark.tidebook.taskCells"

_DEFAULT_TASK_CELLS = "4000000"
_MAX_CORES_PER_FULL_TASK = 16


def session_builder(app_name: str = "tidebook") -> SparkSession.Builder:
    """Return a session builder with the project defaults. The caller sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, expansion_factor: int = 1) -> int:
    """Estimate the partition count needed to bound the cells per task. Triggers a count.

    Spark sizes tasks by compressed bytes, which are a poor proxy for memory usage.
    ``expansion_factor`` is the factor by which a task expands its input. Smaller partitions are
    used when cores would otherwise be idle.
    """
    spark = df.sparkSession
    cells_per_task = int(spark.conf.get(TASK_CELLS_SETTING, _DEFAULT_TASK_CELLS))
    full_tasks = df.count() * len(df.columns) * expansion_factor / cells_per_task
    cores = min(
        spark.sparkContext.defaultParallelism, full_tasks * _MAX_CORES_PER_FULL_TASK
    )
    return math.ceil(max(1, cores, full_tasks))


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key before a fan-out, using an explicit count to prevent AQE coalescing."""
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *keys) if keys else df
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may go without the setting; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise TidebookError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tidebook-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
