import random
import statistics

import pytest

from storecast.operators import stats


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 1001])
def test_exact_median_matches_python(spark, n):
    rng = random.Random(n)
    values = [float(rng.randint(0, 60)) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert stats.exact_median(df, "x") == pytest.approx(statistics.median(values))


def test_exact_median_with_many_ties(spark):
    rng = random.Random(3)
    values = [rng.random() * 1e6 for _ in range(3000)] + [5.0] * 900
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert stats.exact_median(df, "x") == pytest.approx(statistics.median(values))


def test_empty_median(spark):
    df = spark.createDataFrame([], "x double")
    assert stats.exact_median(df, "x") is None


def test_infinite_values_keep_their_place(spark):
    df = spark.createDataFrame([(float("-inf"),), (3.0,), (4.0,), (float("inf"),), (None,)], "x double")
    assert stats.exact_median(df, "x") == 3.5
