"""Session helpers: checkpoint location and scratch locations derived from it."""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
#: Blocks of :func:`short_lived_shuffles` that are open, and what the setting was before the first of them.
_cleanup = {"open": 0, "before": None}


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside this block Spark removes the shuffle files of a query as soon as the query has ended.

    They would stay until the driver collects its garbage otherwise, so a job
    that writes many tables would hold the shuffles of all of them at once.
    Blocks may overlap in several threads; the last one restores the setting.
    """
    with _cleanup_lock:
        if _cleanup["open"] == 0:
            _cleanup["before"] = spark.conf.get(_SHUFFLE_CLEANUP, None)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _cleanup["open"] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup["open"] -= 1
            if _cleanup["open"] == 0 and _cleanup["before"] is None:
                spark.conf.unset(_SHUFFLE_CLEANUP)
            elif _cleanup["open"] == 0:
                spark.conf.set(_SHUFFLE_CLEANUP, _cleanup["before"])


_made = threading.local()


@contextlib.contextmanager
def passing_copies(spark: SparkSession) -> Iterator[None]:
    """Copies of rows that this thread stores inside the block, by :func:`copy_path`, are removed at its end.

    A job that publishes several tables would otherwise leave a copy of the
    sales behind for each step. No frame that reads such a copy may be used
    after the block. An inner block removes its own copies only.
    """
    outer, _made.paths = getattr(_made, "paths", None), []
    try:
        yield
    finally:
        paths, _made.paths = _made.paths, outer
        for path in paths:
            copy = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            copy.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(copy, True)


def copies_pass() -> bool:
    """Whether this thread is in a block of :func:`passing_copies`."""
    return getattr(_made, "paths", None) is not None


def copy_path(path: str) -> str:
    """``path``, a new folder that is about to be written; a block of :func:`passing_copies` removes it at its end."""
    if copies_pass():
        _made.paths.append(path)
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The session's setting is used as is. Only a local-mode session without
    one gets a fresh private folder, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storeledger-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/storeledger/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
