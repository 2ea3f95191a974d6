"""Spark session defaults and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or outputs put
them under the folder the cluster names in ``spark.checkpoint.dir``. Only
local sessions without that setting (tests, a laptop) get a fresh
temporary folder of their own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None,
    app_name: str = "aviary",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Stored intermediate tables are removed once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and
    the session is local, a new temporary folder becomes the context's
    checkpoint folder, so later calls agree. A cluster session without the
    setting is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='aviary-')}")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output below the shared folder."""
    return "/".join([shared_dir(spark), "aviary", *parts])


def input_job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of a job's output for one input folder, the same in every run."""
    return job_dir(spark, name, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared folder (one per run)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` inside, and afterwards what it was."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Every query run inside removes its shuffle files at its end.

    Otherwise they stay on the executors' disks until the session collects
    garbage, so a job of several written steps would hold those of all.
    """
    with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        yield


def hadoop_path(spark: SparkSession, path: str):
    """The file system and path object of ``path``; a path without a scheme is on the default file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop file system."""
    fs, target = hadoop_path(spark, path)
    return bool(fs.exists(target))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    fs, target = hadoop_path(spark, path)
    return bool(fs.exists(target) and fs.getFileStatus(target).isFile())
