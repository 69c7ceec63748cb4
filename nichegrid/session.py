"""SparkSession setup, shared scratch storage and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage
from nichegrid.errors import NicheGridError

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small query plans, so codegen, explain output and debug metadata are much of the cost.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_scratch_lock = threading.Lock()
_scratch_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the package defaults. ``master`` defaults to the one given to ``spark-submit``."""
    builder = SparkSession.builder.appName("nichegrid").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_root(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, which all executors must be able to access.

    Uses ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if root is None:
            if not _is_local_master(spark):
                raise NicheGridError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="nichegrid-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if checkpoint_dir is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the innermost ``scratch_scope``, or under the scratch root if no scope is active."""
    return (
        f"{_scratch_scope_dir.get() or scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary parent directory for every ``new_scratch_path`` in the block, and always delete it on exit.

    DataFrames that read from it must be written out before the block exits. Other threads and runs are not affected.
    """
    with storage.staging(spark, scratch_root(spark)) as scope_dir:
        token = _scratch_scope_dir.set(scope_dir)
        try:
            yield scope_dir
        finally:
            _scratch_scope_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that downstream stages survive executor loss."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to the core count for local sessions.

    Compute-heavy stages with small inputs repartition to this count explicitly so that AQE does not coalesce them.
    """
    default = (
        spark.sparkContext.defaultParallelism
        if _is_local_master(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return int(spark.conf.get(SHUFFLE_PARTITIONS, None) or default)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order. Waits for all jobs before raising."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
