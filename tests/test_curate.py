import datetime as dt

import pytest

from sql_results import canon
from storecast.plans import curate
from storecast.schemas import CURATED_COLUMNS, RAW_SALES_SCHEMA
from storecast.sources.versions import new_version, read_current


def _raw(spark, rows):
    full = [(s, d, w, 0, 50.0, 3.0, 200.0, 7.0) for s, d, w in rows]
    return spark.createDataFrame(full, RAW_SALES_SCHEMA)


HAND_ROWS = [
    (1, "05-02-2010", 100.0), (1, "12-02-2010", 200.0), (1, "26-02-2010", 300.0),
    (1, "05-03-2010", 0.0), (1, "19-03-2010", 400.0), (1, "26-03-2010", 500.0),
    (1, "02-04-2010", 600.0), (1, "9-4-2010", 800.0), (2, "01-01-2010", 400.0),
    (2, "31-12-2012", 1200.0),
    # rows that must be dropped: a return, missing sales, missing store, missing date
    (1, "19-02-2010", -50.0), (1, "12-03-2010", None), (None, "05-02-2010", 50.0), (2, None, 50.0),
]

EXPECTED = {  # (store, date) -> day_of_week, week_of_year, year, rolling, lag_1, lag_4, high
    (1, dt.date(2010, 2, 5)): (4, 5, 2010, 100, 450, 450, 0),
    (1, dt.date(2010, 2, 12)): (4, 6, 2010, 150, 100, 450, 0),
    (1, dt.date(2010, 2, 26)): (4, 8, 2010, 200, 200, 450, 0),
    (1, dt.date(2010, 3, 5)): (4, 9, 2010, 150, 300, 450, 0),
    (1, dt.date(2010, 3, 19)): (4, 11, 2010, 200, 0, 100, 0),
    (1, dt.date(2010, 3, 26)): (4, 12, 2010, 250, 400, 200, 1),
    (1, dt.date(2010, 4, 2)): (4, 13, 2010, 300, 500, 300, 1),
    (1, dt.date(2010, 4, 9)): (4, 14, 2010, 400, 600, 0, 1),
    (2, dt.date(2010, 1, 1)): (4, 53, 2010, 400, 450, 450, 0),
    (2, dt.date(2012, 12, 31)): (0, 1, 2012, 800, 400, 450, 1),
}


def test_hand_worked_curation(spark):
    out = curate.curate(_raw(spark, HAND_ROWS)).collect()
    assert len(out) == len(EXPECTED)
    for r in out:
        exp = EXPECTED[(r.store, r.date)]
        got = (r.day_of_week, r.week_of_year, r.year, r.rolling_avg_7, r.lag_1, r.lag_4, r.high_sales)
        assert got == pytest.approx(exp), (r.store, r.date)


@pytest.mark.parametrize("bad", ["31-02-2010", "2024-01-15"])
def test_malformed_date_fails(spark, bad):
    with pytest.raises(Exception):
        curate.curate(_raw(spark, HAND_ROWS + [(3, bad, 10.0)])).collect()


def test_columns_and_types(spark):
    out = curate.curate(_raw(spark, HAND_ROWS))
    assert out.columns == CURATED_COLUMNS
    assert dict(out.dtypes)["date"] == "date" and dict(out.dtypes)["high_sales"] == "int"


def test_repartitioned_input_gives_same_rows(spark, sf01):
    raw = curate.read_raw_sales(spark, sf01)
    a = curate.curate(raw).collect()
    b = curate.curate(raw.repartition(7, "date")).collect()
    assert canon(a) == canon(b)


def test_layers_rerun_keeps_rows(spark, sf01, tmp_path):
    df = curate.curate(curate.read_raw_sales(spark, sf01))
    staged, cur = str(tmp_path / "staged"), str(tmp_path / "curated")
    first = canon(curate.write_layers(df, staged, cur).collect())
    second = canon(curate.write_layers(df, staged, cur).collect())
    assert first == second == canon(read_current(spark, staged).collect())


def test_load_or_rebuild_fails_without_input(spark, tmp_path):
    def missing():
        return spark.read.parquet(str(tmp_path / "nothing_here"))
    with pytest.raises(Exception):
        curate.load_or_rebuild(spark, str(tmp_path / "c"), str(tmp_path / "s"), missing)


def test_approx_median_label_within_rank_error(spark, sf01):
    exact = {(r.store, r.date, r.weekly_sales): r.high_sales for r in curate.median_labels(spark, sf01).collect()}
    approx = curate.approx_median_labels(spark, sf01).collect()
    values = sorted(k[2] for k in exact)
    n = len(values)
    lo, hi = values[max(0, int(n / 2 - 0.001 * n) - 1)], values[min(n - 1, int(n / 2 + 0.001 * n) + 1)]
    for r in approx:
        if not (lo <= r.weekly_sales <= hi):
            assert r.high_sales == exact[(r.store, r.date, r.weekly_sales)]


def test_unfinished_layer_is_rebuilt(spark, sf01, tmp_path):
    cur = tmp_path / "curated"
    spark.range(3).write.parquet(new_version(str(cur)))
    out = curate.load_or_rebuild(spark, str(cur), str(tmp_path / "staged"),
                                 lambda: curate.read_raw_sales(spark, sf01))
    assert out.columns == CURATED_COLUMNS
    again = curate.load_or_rebuild(spark, str(cur), str(tmp_path / "staged"), lambda: None)
    assert again.count() == out.count()
