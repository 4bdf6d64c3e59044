"""Sales amounts expected in each store's next four weeks.

Each week of the year has an index, learned from all stores: its sales relative to
a store's usual ones.  A store is expected to keep its recent level, once the seasons
are taken out of it, times the index of the week ahead.  One aggregation by store
gathers all that, so a store with a large share of the rows is summed up in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.plans.curate import clean_sales, read_raw_sales
from storecast.plans.growth import weekly_figures
from storecast.session import saved_path
from storecast.sources.versions import replace_table

WEEKS = 4
# The recent level is the mean over this many days.
LEVEL_DAYS = 182


def forecast(figures: DataFrame) -> DataFrame:
    """``store``, ``date``, ``forecast`` and the store's ``last_sales`` for the weeks after its last date.

    ``figures`` has one row of ``sales`` for each store and date.  Weeks of the
    year without any figure count as usual ones.
    """
    usual = figures.groupBy("store").agg(F.avg("sales").alias("usual"), F.max("date").alias("last_date"))
    rows = figures.join(usual, "store").withColumn("week", F.weekofyear("date"))
    # At most 53 rows.
    index = F.broadcast(rows.filter("usual > 0").groupBy("week").agg(F.avg(F.col("sales") / F.col("usual")).alias("index"))
                        .filter("index > 0").checkpoint())
    age = F.datediff("last_date", "date")
    levels = rows.join(index, "week", "left").groupBy("store", "last_date").agg(
        F.avg(F.when(age < LEVEL_DAYS, F.col("sales") / F.coalesce("index", F.lit(1.0)))).alias("level"),
        F.max(F.when(age == 0, F.col("sales"))).alias("last_sales"))
    ahead = F.explode(F.array(*[F.date_add("last_date", 7 * week) for week in range(1, WEEKS + 1)]))
    weeks = levels.withColumn("date", ahead).withColumn("week", F.weekofyear("date")).join(index, "week", "left")
    return weeks.select("store", "date", (F.col("level") * F.coalesce("index", F.lit(1.0))).alias("forecast"), "last_sales")


def held_out_errors(figures: DataFrame) -> DataFrame:
    """One row: mean absolute error on each store's last four dates, forecast without
    them, beside the error of repeating the last figure left."""
    newest = Window.partitionBy("store").orderBy(F.desc("date"))
    ranked = figures.withColumn("_age", F.row_number().over(newest)).checkpoint()
    guesses = forecast(ranked.filter(F.col("_age") > WEEKS).drop("_age"))
    known = guesses.join(ranked.filter(F.col("_age") <= WEEKS), ["store", "date"])
    return known.agg(F.count(F.lit(1)).alias("n_weeks"), F.avg(F.abs(F.col("forecast") - F.col("sales"))).alias("error"),
                     F.avg(F.abs(F.col("last_sales") - F.col("sales"))).alias("error_of_repeating"))


def forecast_errors_path(spark: SparkSession, tables_dir: str) -> str:
    return saved_path(spark, tables_dir, "forecast_errors")


def store_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every store's next four weeks, and save how such forecasts did on its last four dates."""
    figures = weekly_figures(clean_sales(read_raw_sales(spark, tables_dir))).checkpoint()
    replace_table(held_out_errors(figures), forecast_errors_path(spark, tables_dir))
    return forecast(figures).select("store", "date", "forecast")
