"""Monthly sales of each store beside the same weeks a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.plans.curate import clean_sales, read_raw_sales

# 52 weeks, so that a week is compared with one that ended on the same weekday.
YEAR_DAYS = 364


def weekly_figures(kept: DataFrame) -> DataFrame:
    """One figure for each store and date: the mean of the different figures sent for it."""
    sent = kept.select("store", "date", "weekly_sales").distinct()
    return sent.groupBy("store", "date").agg(F.avg("weekly_sales").alias("sales"))


def like_for_like(kept: DataFrame) -> DataFrame:
    """Sales per store and month, and their growth over the weeks that also have a figure a year before.

    Each figure is sent to its own week and to the week a year later, where the
    two meet in one aggregation, so the table is read once and never joined.
    """
    week = F.explode(F.array(F.struct(F.col("date"), F.col("sales"), F.lit(None).cast("double").alias("prior")),
                             F.struct(F.date_add("date", YEAR_DAYS).alias("date"), F.lit(None).cast("double").alias("sales"),
                                      F.col("sales").alias("prior"))))
    weeks = (weekly_figures(kept).select("store", week.alias("week")).select("store", "week.*")
             .groupBy("store", "date").agg(F.max("sales").alias("sales"), F.max("prior").alias("prior"))
             .filter("sales is not null"))
    comparable = F.when(F.col("prior").isNotNull(), F.col("sales"))
    months = weeks.groupBy("store", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sum("sales").alias("sales"), F.count("prior").alias("n_comparable"),
        F.sum(comparable).alias("comparable_sales"), F.sum("prior").alias("prior_sales"))
    return months.withColumn("growth", F.try_divide("comparable_sales", "prior_sales") - 1)


def like_for_like_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like-for-like growth of every store, month by month, over the sales export."""
    return like_for_like(clean_sales(read_raw_sales(spark, tables_dir)))
