"""Global statistics of a numeric column: mean, deviation and medians.

All of them are single-row aggregates with partial aggregation on the map
side, so a hot key or a skewed column never lands on one task.  The exact
median avoids Spark's ``percentile`` aggregate, which merges every distinct
value in a single task; it counts equal values, sorts the distinct ones across
partitions and looks for the middle where the partitions' counts say it lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_moments(df: DataFrame, col: str) -> DataFrame:
    """One row: ``_n``, ``_mean`` and ``_std`` (sample deviation) of ``col``."""
    return df.agg(F.count(col).alias("_n"), F.avg(col).alias("_mean"),
                  F.stddev_samp(col).alias("_std"))


def zscore_column(value: Column, mean: Column, std: Column, n: Column) -> Column:
    """(value - mean) / std; null when fewer than two values or no spread."""
    return F.when((n >= 2) & (std > 0), (value - mean) / std)


def with_zscore(df: DataFrame, col: str = "weekly_sales", out: str = "z_score") -> DataFrame:
    """Add the global z-score of ``col``; the one-row moments ride a broadcast."""
    moments = global_moments(df, col)
    return (df.crossJoin(F.broadcast(moments))
            .withColumn(out, zscore_column(F.col(col), F.col("_mean"), F.col("_std"), F.col("_n")))
            .drop("_n", "_mean", "_std"))


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of non-null ``col``: the mean of the two middle values for
    an even count, as pandas and SQL define it; None for no values.

    Equal values are counted first, partly before the exchange, so the sort sees
    each value once, however many rows share it.
    """
    counted = (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
               .orderBy("value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    # One row per partition.
    parts = counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    total, before, middle = sum(p["n"] for p in parts), 0, []
    for part in parts:
        ranks = [r - before for r in ((total - 1) // 2, total // 2) if before <= r < before + part["n"]]
        before += part["n"]
        if ranks:
            upto = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
            running = counted.filter(F.col("part") == part["part"]).withColumn("upto", upto)
            found = running.agg(*[F.min(F.when(F.col("upto") > r, F.col("value"))) for r in ranks]).first()
            middle += list(found)
    return sum(middle) / len(middle) if middle else None


def approx_median(df: DataFrame, col: str, rank_error: float = 0.001) -> Column:
    """A one-row aggregate column whose value ranks within ``rank_error * n``
    of the middle (Greenwald-Khanna sketch, merged across partitions)."""
    accuracy = int(math.ceil(1.0 / rank_error)) * 10
    return F.percentile_approx(col, 0.5, accuracy)
