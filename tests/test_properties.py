import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from storecast.operators import stats


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=3, max_size=80),
       st.integers(min_value=-1000, max_value=1000))
def test_zscore_laws(spark, sales, shift):
    if len(set(sales)) < 2:
        return
    df = spark.createDataFrame([(float(s),) for s in sales], "x double")
    z = [r.z for r in stats.with_zscore(df, "x", "z").collect()]
    assert abs(sum(z)) < 1e-9 and math.isclose(statistics.stdev(z), 1.0, rel_tol=1e-9)
    shifted = spark.createDataFrame([(float(s + shift),) for s in sales], "x double")
    z2 = [r.z for r in stats.with_zscore(shifted, "x", "z").collect()]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(sorted(z), sorted(z2)))
