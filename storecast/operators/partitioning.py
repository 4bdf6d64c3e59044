"""Spreading CPU-heavy row work over every core."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame, partitions: int | None = None, rows_per_task: int | None = None) -> DataFrame:
    """``df`` in enough tasks for steps that spend much CPU per row (JSON validation, text hashing).

    Tables of as many files as the cluster has cores are split well enough as
    they are, and nothing is moved.  Rows from fewer files, which one task might
    read alone, are dealt out evenly to as many tasks as the session has shuffle
    partitions; ``partitions`` asks for a number of them, whatever the files.
    With ``rows_per_task`` the rows are counted, and a larger table gets more
    tasks instead of longer ones.
    """
    needed = math.ceil(df.count() / rows_per_task) if rows_per_task and partitions is None else 0
    if partitions is None and len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism:
        if needed <= 1 or needed <= df.rdd.getNumPartitions():
            return df
    return df.repartition(partitions or max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
