import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storecast.operators import features, series


def test_blocked_windows_equal_plain_windows(spark):
    # a hot store with most rows, repeated weeks, and small stores
    rng = random.Random(7)
    rows = []
    for i in range(400):
        rows.append((1, i // 2, float(rng.randint(0, 50))))
    for s in range(2, 30):
        for i in range(rng.randint(1, 9)):
            rows.append((s, i, float(rng.randint(0, 50))))
    df = spark.createDataFrame(rows, "store int, date int, weekly_sales double")
    numbered = series.number_rows(df, ["store", "date", "weekly_sales"])
    got = features.add_lags_and_rolling(numbered, block_rows=16)
    w = Window.partitionBy("store").orderBy("date", "weekly_sales")
    want = df.select("*", F.lag("weekly_sales", 1).over(w).alias("lag_1"),
                     F.lag("weekly_sales", 4).over(w).alias("lag_4"),
                     F.avg("weekly_sales").over(w.rowsBetween(-6, 0)).alias("rolling_avg_7"))
    cols = ["store", "date", "weekly_sales", "lag_1", "lag_4", "rolling_avg_7"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_positions_are_consecutive(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("store"), F.col("id").alias("date"))
    numbered = series.number_rows(df.repartition(5), ["store", "date"])
    pos = sorted(r[0] for r in numbered.select(series.POS).collect())
    assert pos == list(range(1000))
    ranked = series.position_in_series(numbered, ["store"]).collect()
    for store in range(3):
        got = sorted(r.row_in_series for r in ranked if r.store == store)
        assert got == list(range(1, len(got) + 1))


def test_rolling_mean_without_the_current_row(spark):
    df = spark.createDataFrame([(1, d, float(d * 10)) for d in range(1, 11)],
                               "store int, date int, weekly_sales double")
    numbered = series.number_rows(df, ["store", "date", "weekly_sales"])
    got = {r.date: r.rolling_avg_7 for r in
           features.add_lags_and_rolling(numbered, block_rows=8, include_current=False).collect()}
    assert got[1] is None and got[2] == 10.0 and got[9] == sum(range(20, 90, 10)) / 7


def test_hot_store_is_split_into_bounded_blocks(spark):
    # store 7 holds a third of all rows
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("store"),
        F.col("id").alias("date"), (F.col("id") % 13).cast("double").alias("weekly_sales"))
    numbered = series.number_rows(df, ["store", "date"])
    blocks = series.blocked_window_input(numbered, lookback=6, block_rows=100)
    sizes = [r["count"] for r in blocks.groupBy(series.BLOCK, "store").count().collect()]
    assert max(sizes) <= 106
    hot = blocks.filter("store = 7 AND NOT _halo").select(series.BLOCK).distinct().count()
    assert hot >= 10
