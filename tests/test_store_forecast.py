"""Forecast amounts: four weeks for every store, better than repeating the last figure."""
import datetime as dt
import math
import os

from storecast.plans import curate, store_forecast
from storecast.sources.versions import read_current


def test_every_store_gets_four_weeks_and_errors_fall(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = store_forecast.store_forecasts(spark, tables).collect()
    kept = curate.clean_sales(curate.read_raw_sales(spark, tables))
    last = {r[0]: r[1] for r in kept.groupBy("store").agg({"date": "max"}).collect()}
    assert {(r.store, r.date) for r in rows} == {(s, d + dt.timedelta(7 * w)) for s, d in last.items() for w in (1, 2, 3, 4)}
    assert len(rows) == 4 * len(last) and all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    errors = read_current(spark, store_forecast.forecast_errors_path(spark, tables)).first()
    assert errors.n_weeks > 0 and errors.error < errors.error_of_repeating


def test_short_and_idle_stores(spark):
    day = dt.date(2022, 3, 4)
    figures = spark.createDataFrame([(1, day, 50.0), (2, day, 0.0)], "store int, date date, sales double")
    got = {(r.store, r.forecast, r.last_sales) for r in store_forecast.forecast(figures).collect()}
    assert got == {(1, 50.0, 50.0), (2, 0.0, 0.0)}
    assert store_forecast.forecast(figures.limit(0)).count() == 0
