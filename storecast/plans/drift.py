"""How far the features sent for scoring have moved from those the classifier learned from.

The distance between two samples is the greatest difference between their
distribution functions.  Equal values are counted first; the counts are then
sorted across partitions and summed up within each, starting from the totals
of the partitions before, so no month and feature has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.text import utc_wall_clock
from storecast.plans import training
from storecast.plans.curate import curate, read_raw_sales
from storecast.plans.serving import accepted_requests
from storecast.schemas import FEATURES
from storecast.sources.tables import read_table


def _value_counts(rows: DataFrame, month: str, count: str) -> DataFrame:
    """How often each feature has each value in each ``month``."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                               for f in FEATURES]))
    return (rows.select(month, each.alias("_f")).select(month, "_f.*")
            .groupBy(month, "feature", "value").agg(F.count(F.lit(1)).alias(count)))


def distribution_distance(counts: DataFrame, keys: list[str], value: str, a: str, b: str) -> DataFrame:
    """Per ``keys``: ``n_a``, ``n_b``, ``mean_a``, ``mean_b`` and ``distance`` of two counted samples.

    ``counts`` has one row for each different ``value``, with how often sample
    ``a`` and sample ``b`` hold it.  Keys that either sample lacks are left out.
    """
    placed = (counts.orderBy(*keys, value).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    # At most one row for each key and partition.
    by_part = placed.groupBy(*keys, "_part").agg(
        F.sum(a).alias("_a"), F.sum(b).alias("_b"),
        F.sum(F.col(a) * F.col(value)).alias("_sum_a"), F.sum(F.col(b) * F.col(value)).alias("_sum_b"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select(
        *keys, "_part",
        F.coalesce(F.sum("_a").over(before), F.lit(0)).alias("_start_a"),
        F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_start_b"),
        F.sum("_a").over(whole).alias("n_a"), F.sum("_b").over(whole).alias("n_b"),
        F.sum("_sum_a").over(whole).alias("_all_a"), F.sum("_sum_b").over(whole).alias("_all_b"),
    ).filter("n_a > 0 and n_b > 0")
    upto = Window.partitionBy(*keys, "_part").orderBy(value)
    running = placed.select(*keys, "_part", F.sum(a).over(upto).alias("_upto_a"), F.sum(b).over(upto).alias("_upto_b"))
    gap = F.abs((F.col("_start_a") + F.col("_upto_a")) / F.col("n_a")
                - (F.col("_start_b") + F.col("_upto_b")) / F.col("n_b"))
    return (running.join(starts, [*keys, "_part"]).groupBy(*keys)
            .agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"),
                 (F.first("_all_a") / F.first("n_a")).alias("mean_a"),
                 (F.first("_all_b") / F.first("n_b")).alias("mean_b"), F.max(gap).alias("distance")))


def drift(trained: DataFrame, requests: DataFrame) -> DataFrame:
    """Per month of the requests and feature: means and distance of trained and served values.

    ``trained``: ``date`` and the features of training rows; ``requests``: ``received_at``
    and the features of complete requests.  A month is compared with the training
    rows of the same month in any year, so that seasons don't count as drift.
    """
    served = _value_counts(requests.withColumn("month_start", F.trunc(utc_wall_clock(F.col("received_at")), "month")),
                           "month_start", "n_served").checkpoint()
    learned = _value_counts(trained.withColumn("season", F.month("date")), "season", "n_trained")
    months = served.select("month_start").distinct().withColumn("season", F.month("month_start"))
    learned = learned.join(months, "season").select("month_start", "feature", "value", "n_trained",
                                                    F.lit(0).cast("long").alias("n_served"))
    both = learned.unionByName(served.withColumn("n_trained", F.lit(0).cast("long")))
    counts = both.groupBy("month_start", "feature", "value").agg(F.sum("n_trained").alias("n_trained"),
                                                                 F.sum("n_served").alias("n_served"))
    found = distribution_distance(counts, ["month_start", "feature"], "value", "n_trained", "n_served")
    return found.select(F.col("month_start").alias("month"), "feature", F.col("n_b").alias("n_requests"),
                        F.col("mean_a").alias("train_mean"), F.col("mean_b").alias("served_mean"), "distance")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the twelve features between the training weeks and the prediction requests."""
    rows = training.with_split(curate(read_raw_sales(spark, tables_dir))).filter("split = 'train'")
    requests = accepted_requests(read_table(spark, tables_dir, "predict_requests"))
    for name in FEATURES:
        requests = requests.filter(~F.isnan(F.col(name).cast("double")))
    return drift(rows, requests)
