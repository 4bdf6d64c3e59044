import pytest
from pyspark.sql import functions as F
from storecast.plans import curate, training


@pytest.fixture(scope="module")
def split_rows(spark, sf01):
    curated = curate.curate(curate.read_raw_sales(spark, sf01))
    return training.with_split(curated).persist()


@pytest.fixture(scope="module")
def small_model(split_rows):
    # fewer rounds than the production setting keep the test quick
    return training.fit(split_rows.filter(F.col("split") == "train"), rounds=15)


def test_split_is_keyed_and_about_a_fifth(split_rows):
    test_share = split_rows.filter(F.col("split") == "test").count() / split_rows.count()
    assert 0.15 < test_share < 0.25
    sides = split_rows.groupBy("store", "date").agg(F.countDistinct("split").alias("n"))
    assert sides.filter("n > 1").count() == 0


def test_reload_scores_the_same(spark, split_rows, small_model, tmp_path):
    training.save(small_model, str(tmp_path / "m"))
    again = training.load(str(tmp_path / "m"))
    assert training.model_features(again) == training.FEATURES
    test = split_rows.filter(F.col("split") == "test")
    a = training.score(small_model, test).select("store", "date", "weekly_sales", "prediction", "probability_1")
    b = training.score(again, test).select("store", "date", "weekly_sales", "prediction", "probability_1")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_importances_sum_to_one(small_model):
    rows = training.importances(small_model).collect()
    assert len(rows) == 12 and abs(sum(r.importance for r in rows) - 1) < 1e-3
    assert sorted(r.rank for r in rows) == list(range(1, 13))


def test_missing_model_fails(tmp_path):
    with pytest.raises(FileNotFoundError):
        training.load(str(tmp_path / "absent"))


def test_validation_curve_ends_at_model_logloss(split_rows, small_model):
    test = training._labelled(split_rows.filter(F.col("split") == "test"))
    vectors = small_model.stages[0].transform(test)
    curve = [v / 2.0 for v in small_model.stages[-1].evaluateEachIteration(vectors)]
    scored = training.score(small_model, test)
    p = F.col("probability_1")
    direct = scored.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    assert len(curve) == 15 and all(v > 0 for v in curve)
    assert curve[-1] == pytest.approx(direct, rel=1e-9)
