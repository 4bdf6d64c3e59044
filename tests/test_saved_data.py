"""What one run saves is what later runs find."""
import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from storecast.plans import curate, reconcile, retrieval, training
from storecast.sources.tables import read_table

_SESSION = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
spark.sparkContext.setCheckpointDir(sys.argv[1])
from storecast.plans import serving, training
"""


def test_a_later_session_scores_with_the_saved_model(data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    for job in ("training.trained_metrics(spark, sys.argv[2], rounds=3).collect()",
                "assert serving.batch_scores(spark, sys.argv[2]).count() > 0"):
        subprocess.run([sys.executable, "-c", _SESSION + job, str(tmp_path), tables], check=True,
                       cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_sessions_with_own_checkpoints_share_the_warehouse(data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    session = _SESSION.replace('.config("spark.ui', f'.config("spark.sql.warehouse.dir", "{tmp_path}/warehouse").config("spark.ui')
    jobs = ("training.held_out_predictions(spark, sys.argv[2], rounds=2).collect()",
            "assert serving.batch_scores(spark, sys.argv[2] + '/').count() > 0\n"
            "try: serving.batch_scores(spark, '/elsewhere')\n"
            "except FileNotFoundError: pass\n"
            "else: raise AssertionError('scored without a model')")
    for i, job in enumerate(jobs):
        subprocess.run([sys.executable, "-c", session + job, f"{tmp_path}/{i}", tables], check=True,
                       cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_earlier_readers_keep_their_files(spark, sf01):
    before = curate.curated_sales(spark, sf01)
    n = before.count()
    curate.series_positions(spark, sf01)
    assert before.count() == n


def test_a_nan_feature_is_scored(spark, sf01):
    rows = training.with_split(curate.curated_table(spark, sf01))
    model = training.fit(rows, rounds=2)
    odd = rows.limit(3).withColumn("cpi", F.lit(float("nan")))
    assert training.score(model, odd).filter("prediction is null").isEmpty()


def test_context_keeps_line_separators(spark):
    content = "a\u0085b\u2028c\u2029d"
    hits = spark.createDataFrame([(1, 1, content, None)], "query_id long, rank int, content string, source string")
    assert retrieval.context_lines(hits, "query_id").first().context == f'- {{"content": "{content}", "source": null}}'


def test_reconciled_figures(spark, sf01):
    day = dt.date(2023, 1, 6)
    export = spark.createDataFrame([(1, day, 5.0), (1, day, 5.0), (2, day, 7.0), (3, day, 1.0)],
                                   "store int, date date, weekly_sales double")
    uploads = spark.createDataFrame([(1, day, 4.0, 1, 1, 0), (1, day, 5.0, 2, 1, 0), (2, day, 7.0, 2, 1, 0),
                                     (2, day, 8.0, 2, 1, 1), (4, day, 9.0, 1, 1, 0)],
                                    "store int, week date, weekly_sales double, received_at int, request_id int, "
                                    "record_index int")
    got = {r.store: (r.n_export, r.n_ingested, r.latest_ingested, r.status)
           for r in reconcile.reconcile(export, uploads).collect()}
    assert got == {1: (2, 2, 5.0, "same"), 2: (1, 2, 8.0, "different"), 3: (1, 0, None, "export_only"),
                   4: (0, 1, 9.0, "ingest_only")}
    kept = curate.curated_sales(spark, sf01).count()
    assert reconcile.reconciled_sales(spark, sf01).agg(F.sum("n_export")).first()[0] == kept


def test_search_reads_the_refreshed_index(spark, sf01):
    first = retrieval.refreshed_index_answers(spark, sf01)
    requests = read_table(spark, sf01, "search_requests")
    again = retrieval.saved_index_answers(spark, sf01, requests)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))
    assert first.groupBy("query_id", "content", "source").count().filter("count > 1").isEmpty()


def test_index_jobs_replace_the_index(spark, sf01):
    catalog = read_table(spark, sf01, "product_catalog").distinct().count()
    assert retrieval.indexed_catalog(spark, sf01).count() == catalog
    merged = retrieval.upserted_knowledge(spark, sf01)
    assert merged.count() == catalog + read_table(spark, sf01, "knowledge_docs").count()
    assert retrieval.embedded_catalog(spark, sf01).count() == read_table(spark, sf01, "product_catalog").count()
    assert retrieval.text_searches(spark, sf01).groupBy("query_id", "rank").count().filter("count > 1").isEmpty()
