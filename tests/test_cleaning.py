import pytest
from pyspark.sql import functions as F

from storecast.operators import cleaning
from storecast.operators.split import split_side


def test_normalize_is_idempotent_and_keeps_values(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], ["Product Id ", " Unit Price", "stock_qty"])
    once = cleaning.normalize_columns(df)
    assert once.columns == ["product_id", "unit_price", "stock_qty"]
    assert cleaning.normalize_columns(once).columns == once.columns
    assert once.collect()[0] == (1, "a", 2.5)


def test_normalize_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], ["Store Id", "store_id"])
    with pytest.raises(ValueError):
        cleaning.normalize_columns(df)


def test_missing_feature_fails(spark):
    df = spark.createDataFrame([(1,)], ["day_of_week"])
    with pytest.raises(ValueError):
        cleaning.select_features(df)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, "1-1-2021", float("nan")), (1, "1-1-2021", 5.0), (None, "x", 1.0)],
                               "store int, date string, weekly_sales double")
    assert cleaning.drop_missing_keys(df).count() == 1
    assert cleaning.drop_returns(df).count() == 2


def test_split_ignores_row_order(spark):
    rows = [(s, f"2021-0{m}-0{d}") for s in range(1, 6) for m in range(1, 4) for d in range(1, 8)]
    df = spark.createDataFrame(rows, "store int, d string").withColumn("date", F.to_date("d"))
    a = {(r.store, r.d): r.side for r in df.select("store", "d", split_side(F.col("store"), F.col("date")).alias("side")).collect()}
    shuffled = df.orderBy(F.rand(7)).repartition(5)
    b = {(r.store, r.d): r.side for r in shuffled.select("store", "d", split_side(F.col("store"), F.col("date")).alias("side")).collect()}
    assert a == b and set(a.values()) == {"test", "train"}
