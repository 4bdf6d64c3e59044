"""Saved tables and models that are replaced as a whole.

Every write goes to a folder of its own, and a small entry then makes it the
current one.  Readers of an earlier version keep their files, and a write cut
short never becomes current.  Folders below ``versions`` other than the
current one may be deleted once nobody reads them.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.session import path_exists

_ENTRY = "at long, version string"


def new_version(path: str) -> str:
    """A folder for the next version of what is saved at ``path``."""
    return posixpath.join(path, "versions", uuid.uuid4().hex)


def make_current(spark: SparkSession, path: str, version: str) -> None:
    """Let readers of ``path`` find ``version`` from now on; the latest call counts.

    Each entry has a folder of its own, so jobs that save at the same time don't meet.
    """
    name = posixpath.basename(version)
    entry = spark.createDataFrame([(time.time_ns(), name)], _ENTRY)
    entry.coalesce(1).write.parquet(posixpath.join(path, "current", name))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version, or None when nothing was saved."""
    entries = posixpath.join(path, "current")
    if not path_exists(spark, entries):
        return None
    latest = (spark.read.schema(_ENTRY).option("recursiveFileLookup", "true").parquet(entries)
              .orderBy(F.desc("at")).first())
    return latest and posixpath.join(path, "versions", latest["version"])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as the current version at ``path`` and read it back."""
    version = new_version(path)
    df.write.parquet(version)
    make_current(df.sparkSession, path, version)
    return df.sparkSession.read.parquet(version)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or None."""
    version = current_version(spark, path)
    return version and spark.read.parquet(version)
