"""Tables stored as whole versions: readers see a version once all of it is written, and never a part.

A version is a folder of Parquet tables below ``path/data``. An empty file of
the same name below ``path/published`` makes it the current one. It is created
last, in one step, so a run that stops before leaves the previous version in
use; what it has written is never read. Earlier versions stay readable. One
writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aviary.session import hadoop_path

PUBLISHED, DATA = "published", "data"


def published_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of every published version by its number, from 1 up."""
    fs, folder = hadoop_path(spark, f"{path}/{PUBLISHED}")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return {int(name.split("-")[0]): f"{path}/{DATA}/{name}" for name in sorted(names)}


def publish(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` as the next version and make it the current one; returns its number.

    The tables may be built from the current version.
    """
    version = max(published_versions(spark, path), default=0) + 1
    name = f"{version}-{uuid.uuid4().hex}"
    for table, rows in tables.items():
        rows.write.parquet(f"{path}/{DATA}/{name}/{table}")
    fs, mark = hadoop_path(spark, f"{path}/{PUBLISHED}/{name}")
    if not fs.createNewFile(mark):
        raise RuntimeError(f"version {version} of {path} could not be published")
    return version


def read_version(spark: SparkSession, path: str, table: str, version: int | None = None) -> DataFrame:
    """A table of the version with this number, the current one by default."""
    versions = published_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no version is published in {path}")
    return spark.read.parquet(f"{versions[version or max(versions)]}/{table}")
