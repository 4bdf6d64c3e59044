"""Rolling means and lags of every store, kept up to date while sales uploads land.

State is a set of append-only tables with a folder for each micro-batch, so a
batch replayed after a failure replaces just its own rows.  A batch reads what
earlier ones left behind, and only appends: the calls it counts, the repeats it
found, and the records whose features are new or have changed.  The latest row
of a record is its current one.  A call that arrives late but was received
before its counted copy takes that copy's place, so the order of arrival
doesn't matter.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.features import add_lags_and_rolling, number_series
from storecast.operators.series import POS
from storecast.plans.ingest import checked_requests, quarantine_rows
from storecast.plans.reconcile import uploaded_figures
from storecast.session import path_exists, saved_path
from storecast.streaming import common

_KEY = ["request_id", "record_index"]
_FEATURES = ["rolling_avg_7", "lag_1", "lag_4"]
COLUMNS = [*_KEY, "store", "date", "weekly_sales", *_FEATURES]

_CALLS = "digest string, received_at timestamp, request_id long"
_ROWS = ("request_id long, record_index int, store int, date date, weekly_sales double, rolling_avg_7 double, "
         "lag_1 double, lag_4 double, withdrawn boolean")


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` wrote to a table."""
    schema += ", batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < batch_id)


def latest_rows(rows: DataFrame) -> DataFrame:
    """The current row of every record; records of withdrawn calls are left out."""
    value = F.struct(*[c for c in rows.columns if c not in (*_KEY, "batch_id")])
    return (rows.groupBy(*_KEY).agg(F.max_by(value, "batch_id").alias("_row"))
            .select(*_KEY, "_row.*").filter(~F.col("withdrawn")).drop("withdrawn"))


def update_features(batch: DataFrame, batch_id: int, base: str) -> None:
    """Take one batch of upload calls into the state below ``base``."""
    spark = batch.sparkSession
    # A digest stands for sender and body, which are kept out of the exchanges.
    digest = F.sha2(F.concat(F.length("sender").cast("string"), F.lit(":"), "sender", "body"), 256)
    checked = checked_requests(batch).withColumn("digest", digest).persist()
    common.write_batch(quarantine_rows(checked), posixpath.join(base, "quarantine"), batch_id)

    calls_path = posixpath.join(base, "calls")
    landed = checked.filter("digest is not null").select("digest", "received_at", "request_id", F.lit(True).alias("new"))
    seen = (_earlier(spark, calls_path, _CALLS, batch_id).join(landed.select("digest").distinct(), "digest", "left_semi")
            .groupBy("digest").agg(F.min(F.struct("received_at", "request_id")).alias("_call"))
            .select("digest", "_call.*", F.lit(False).alias("new")))
    calls = landed.unionByName(seen)
    first = calls.groupBy("digest").agg(F.min(F.struct("received_at", "request_id")).alias("_first"))
    calls = (calls.join(first, "digest").withColumn("counts", F.col("request_id") == F.col("_first.request_id"))
             .select("digest", "received_at", "request_id", "new", "counts",
                     F.col("_first.request_id").alias("first_request_id")).checkpoint())
    common.write_batch(calls.filter("new and counts").select("digest", "received_at", "request_id"), calls_path, batch_id)
    common.write_batch(calls.filter("not counts").select("request_id", "received_at", "first_request_id"),
                       posixpath.join(base, "repeats"), batch_id)

    counted = calls.filter("new and counts").select("request_id")
    figures = uploaded_figures(checked).join(counted, "request_id", "left_semi").checkpoint()
    checked.unpersist()
    common.write_batch(figures.filter("week is null").drop("week"), posixpath.join(base, "undated"), batch_id)
    records = (figures.filter("week is not null")
               .select(*_KEY, "store", F.col("week").alias("date"), "weekly_sales"))

    # Copies have the same stores, so the stores of new records are all that changes.
    rows_path = posixpath.join(base, "features")
    withdrawn = calls.filter("not new and not counts").select("request_id")
    touched = records.select("store").distinct()
    before = latest_rows(_earlier(spark, rows_path, _ROWS, batch_id).join(touched, "store", "left_semi")).checkpoint()
    kept = before.join(withdrawn, "request_id", "left_anti")
    numbered = number_series(kept.select(*records.columns).unionByName(records),
                             order=("date", "weekly_sales", *_KEY))
    now = add_lags_and_rolling(numbered).drop(POS)
    old = kept.select(*_KEY, F.struct(*_FEATURES).alias("_old"))
    changed = (now.join(old, _KEY, "left").filter(~F.col("_old").eqNullSafe(F.struct(*_FEATURES)))
               .select(*COLUMNS, F.lit(False).alias("withdrawn")))
    gone = before.join(withdrawn, "request_id", "left_semi").select(*COLUMNS, F.lit(True).alias("withdrawn"))
    common.write_batch(changed.unionByName(gone), rows_path, batch_id)


def follow_uploads(stream: DataFrame, base: str) -> DataFrame:
    """Take in all uploads landed so far; the features of every counted record afterwards."""
    common.run_until_caught_up(stream, lambda batch, batch_id: update_features(batch, batch_id, base),
                               posixpath.join(base, "checkpoint"))
    every = _earlier(stream.sparkSession, posixpath.join(base, "features"), _ROWS, (1 << 63) - 1)
    return latest_rows(every).select(*COLUMNS)


def live_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the upload table; each counted record with its store's rolling mean and lags."""
    return follow_uploads(common.read_stream(spark, tables_dir, "ingest_requests"),
                          saved_path(spark, tables_dir, "live_features"))
