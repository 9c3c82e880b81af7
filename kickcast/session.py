"""Spark session configuration, shared working directories and parallelism helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from kickcast.sources import filesystem

SHARED_MOUNT_SETTING = "spark.kickcast.sharedMount"
MAX_GROUP_ROWS_SETTING = "spark.kickcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Most lookups here feed an aggregation on the join key. Adaptive query execution splits a skewed key in such a join
# only if it is allowed to add a shuffle afterwards.
SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    SKEW_JOIN_SETTING: "true",
}

Result = TypeVar("Result")

_WORK_FOLDER_SETTING = "spark.kickcast.workFolder"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("kickcast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_joins(spark: SparkSession) -> None:
    """Force skew join optimisation on an externally created session, unless the option is already set."""
    if spark.conf.get(SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(SKEW_JOIN_SETTING, "true")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unconfigured.

    ``spark.checkpoint.dir`` is assumed to be shared even if it is a ``file:`` path, since mounted volumes use that
    scheme. On a cluster, a ``file:`` path set only through ``setCheckpointDir`` is rejected. In both cases,
    ``spark.kickcast.sharedMount`` overrides whether the path is treated as mounted on every node.
    """
    sc = spark.sparkContext
    mode = sc.master.partition("[")[0]
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured_dir or sc.getCheckpointDir()
    if folder is None:
        if mode != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kickcast-")
    is_mounted = (
        spark.conf.get(SHARED_MOUNT_SETTING, "true" if configured_dir else "false")
        == "true"
    )
    shares_disk = mode in ("local", "local-cluster") or is_mounted
    if not shares_disk and filesystem.qualify_path(spark, folder).startswith("file:"):
        raise RuntimeError(
            f"{folder} is on each machine's own disk; if they all mount it, set {SHARED_MOUNT_SETTING}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current :func:`work_folder`, falling back to the shared directory."""
    return f"{spark.conf.get(_WORK_FOLDER_SETTING, '') or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Store the session's intermediate tables in a temporary directory that is deleted on exit.

    Results that depend on them must be written or collected inside the block.
    """
    previous_dir = spark.conf.get(_WORK_FOLDER_SETTING, "")
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as work_dir:
        spark.conf.set(_WORK_FOLDER_SETTING, work_dir)
        try:
            yield work_dir
        finally:
            spark.conf.set(_WORK_FOLDER_SETTING, previous_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may sort or hold in memory. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages: the configured shuffle partitions, and at least one per core."""
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
    return max(spark.sparkContext.defaultParallelism, int(configured_partitions or 0))


@contextmanager
def widened(spark: SparkSession, min_tasks: int) -> Iterator[None]:
    """Use at least ``min_tasks`` partitions for shuffles executed, or planned by :func:`spread`, in the block."""
    previous_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
    if min_tasks <= get_task_count(spark):
        yield
        return
    spark.conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        max(min_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))),
    )
    try:
        yield
    finally:
        if previous_partitions is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, previous_partitions)


def spread(rows: DataFrame, *keys: Column | str, min_tasks: int = 1) -> DataFrame:
    """Hash-partition ``rows`` across all tasks. Use for small, compute-heavy inputs that Spark would coalesce."""
    return rows.repartition(max(get_task_count(rows.sparkSession), min_tasks), *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
