"""Session helpers: building a session and finding shared scratch space.

What later runs read (layers, logs, models, indexes, stream sinks and progress)
lies below the folder named in ``spark.storecast.dir``, or else in the warehouse
folder that the session was given, or else in ``spark.checkpoint.dir``.  Scratch
tables lie below the first or the last of them.  These folders are shared by
every executor and stay the same from session to session, so a later session
finds what an earlier one saved.  The library only reads the settings; callers
such as tests set the checkpoint folder when it is unset.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(app_name: str = "storecast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  max_partition_bytes: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE (with skew-join
    splitting and partition coalescing) and Arrow on, the web UI off.

    ``shuffle_partitions`` should give shuffle partitions of roughly
    100-200 MB at the expected data size; AQE merges small ones at run time.
    ``max_partition_bytes`` (for example ``"128m"``) bounds the input split
    size of file scans.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf_root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf_root:
            spark.sparkContext.setCheckpointDir(conf_root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by "
            "all executors (or call sparkContext.setCheckpointDir)")
    return root


def workspace(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared folder for saved data, the same in every session.

    With ``fresh=True`` a unique leaf is appended, so each call gets a folder
    nobody else writes to.
    """
    # Spark adds a folder for the session to the one it was given.
    root = spark.conf.get("spark.storecast.dir", None) or posixpath.dirname(checkpoint_root(spark).rstrip("/"))
    path = posixpath.join(root, "storecast", *parts)
    if fresh:
        path = posixpath.join(path, uuid.uuid4().hex)
    return path


def saved_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where jobs over ``tables_dir`` keep what later runs read.

    Checkpoint folders are scratch that each session may have to itself, so a
    warehouse folder is preferred where one was set; Spark's default one, in
    the current folder of this machine, isn't used.
    """
    place = posixpath.normpath(tables_dir) if "://" not in tables_dir else tables_dir.rstrip("/")
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    warehouse = spark.sparkContext.getConf().get("spark.sql.warehouse.dir", None)
    if warehouse and not spark.conf.get("spark.storecast.dir", None):
        return posixpath.join(warehouse, "storecast", "saved", key, *parts)
    return workspace(spark, "saved", key, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or a folder) exists.

    Loading a path lists its files at once, without reading them, and fails
    with PATH_NOT_FOUND when it is missing.
    """
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return True
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise

