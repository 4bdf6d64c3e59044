"""Feature drift, like-for-like growth, and setting the service up in one run."""
import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from storecast.plans import curate, drift, growth, training
from storecast.schemas import FEATURES
from storecast.sources.tables import read_table


def test_growth_by_hand(spark):
    day = dt.date(2022, 1, 7)
    later = day + dt.timedelta(364)
    rows = [(1, day, 10.0), (1, day, 10.0), (1, day, 20.0), (1, later, 30.0), (1, dt.date(2023, 1, 13), 5.0),
            (2, day, 0.0), (2, later, 4.0)]
    kept = spark.createDataFrame(rows, "store int, date date, weekly_sales double")
    got = {(r.store, r.month.year): tuple(r)[2:] for r in growth.like_for_like(kept).collect()}
    assert got == {(1, 2022): (1, 15.0, 0, None, None, None), (1, 2023): (2, 35.0, 1, 30.0, 15.0, 1.0),
                   (2, 2022): (1, 0.0, 0, None, None, None), (2, 2023): (1, 4.0, 1, 4.0, 0.0, None)}


def test_distance_matches_a_plain_comparison(spark, sf01):
    got = drift.feature_drift(spark, sf01).toPandas().set_index(["month", "feature"])
    train = training.with_split(curate.curate(curate.read_raw_sales(spark, sf01))).filter("split = 'train'").toPandas()
    requests = read_table(spark, sf01, "predict_requests").toPandas().dropna(subset=FEATURES)
    season = pd.to_datetime(train["date"]).dt.month
    month = requests["received_at"].dt.to_period("M")
    want = {}
    for m, served in requests.groupby(month):
        learned = train[season == m.month]
        for f in FEATURES if len(learned) else []:
            a, b = np.sort(learned[f].to_numpy(float)), np.sort(served[f].to_numpy(float))
            at = np.concatenate([a, b])
            gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            want[(m.start_time.date(), f)] = (len(b), a.mean(), b.mean(), gap)
    assert set(got.index) == set(want) and want
    for key, row in want.items():
        assert tuple(got.loc[key]) == pytest.approx(row), key


def test_ranges_apart_and_months_on_one_side(spark):
    counts = spark.createDataFrame([("x", 1.0, 2, 0), ("x", 2.0, 0, 3), ("y", 1.0, 1, 1), ("z", 1.0, 4, 0)],
                                   "k string, v double, a long, b long")
    got = {r.k: tuple(r)[1:] for r in drift.distribution_distance(counts, ["k"], "v", "a", "b").collect()}
    assert got == {"x": (2, 3, 1.0, 2.0, 1.0), "y": (1, 1, 1.0, 1.0, 0.0)}
