from storecast.__main__ import JOBS, main


def test_runner_writes_a_job_result(spark, sf01, tmp_path):
    out = str(tmp_path / "trend")
    main(["anomaly-trend", sf01, "--out", out, "--checkpoint-dir", str(tmp_path / "ckpt")])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5 and sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_every_job_is_callable():
    assert all(callable(f) for f in JOBS.values()) and len(JOBS) >= 25
