"""Continuous ingest of landed sales uploads into the sales log.

Each upload is validated on its own (no state), so micro-batches are
independent: accepted records go to the append-only sales log and rejected
uploads to quarantine, each batch into its own replaceable folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.plans.ingest import LOG_COLUMNS, accepted_records, checked_requests, quarantine_rows
from storecast.session import saved_path
from storecast.streaming import common


def ingest_batches(stream: DataFrame, log_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Run the ingest stream until it has caught up with the landed files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_requests(batch).persist()
        common.write_batch(quarantine_rows(checked), quarantine_path, batch_id)
        rows = accepted_records(checked).withColumn("created_at", F.current_timestamp())
        common.write_batch(rows, log_path, batch_id)
        checked.unpersist()

    common.run_until_caught_up(stream, handle, checkpoint)


def streamed_sales_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the upload table into its sales log; the log afterwards."""
    base = saved_path(spark, tables_dir, "ingest_stream")
    log_path = posixpath.join(base, "sales_log")
    ingest_batches(common.read_stream(spark, tables_dir, "ingest_requests"), log_path,
                   posixpath.join(base, "quarantine"), posixpath.join(base, "checkpoint"))
    return common.read_sink(spark, log_path, LOG_COLUMNS)
