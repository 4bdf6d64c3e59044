"""Comparing the weekly sales export with the sales that stores uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.dates import DAY_FIRST, ISO_DATE
from storecast.operators import validation
from storecast.plans.curate import clean_sales, read_raw_sales
from storecast.plans.ingest import checked_requests
from storecast.session import saved_path
from storecast.sources.tables import read_table
from storecast.sources.versions import replace_table

_DATE_TEXT = ((r"^\d{1,2}-\d{1,2}-\d{4}$", DAY_FIRST), (r"^\d{4}-\d{2}-\d{2}$", ISO_DATE))


def uploaded_figures(checked: DataFrame) -> DataFrame:
    """Non-negative sales of accepted uploads; ``week`` is null where the date can't be read."""
    records = (checked.filter("accepted")
               .select("request_id", "received_at", F.posexplode("_records").alias("record_index", "_record"))
               .select("request_id", "received_at", "record_index", *validation.typed_record(F.col("_record"))))
    week = F.coalesce(*(F.when(F.col("date").rlike(text), F.try_to_date("date", pattern))
                        for text, pattern in _DATE_TEXT))
    return records.filter((F.col("weekly_sales") >= 0) & ~F.isnan("weekly_sales")).withColumn("week", week)


def reconcile(export: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per store and week found in either source, with how their figures compare.

    ``export``: ``store``, ``date``, ``weekly_sales``; ``uploads``: as from
    ``uploaded_figures``, with a readable week.  The latest upload counts.
    """
    exported = export.groupBy("store", "date").agg(
        F.count(F.lit(1)).alias("n_export"), F.min("weekly_sales").alias("export_low"),
        F.max("weekly_sales").alias("export_high"))
    uploaded = uploads.groupBy("store", F.col("week").alias("date")).agg(
        F.count(F.lit(1)).alias("n_ingested"),
        F.max_by("weekly_sales", F.struct("received_at", "request_id", "record_index")).alias("latest_ingested"))
    same = (F.col("export_low") == F.col("latest_ingested")) & (F.col("export_high") == F.col("latest_ingested"))
    status = (F.when(F.col("n_ingested").isNull(), "export_only").when(F.col("n_export").isNull(), "ingest_only")
              .when(same, "same").otherwise("different"))
    none = F.lit(0).cast("long")
    return exported.join(uploaded, ["store", "date"], "full").select(
        "store", "date", F.coalesce("n_export", none).alias("n_export"), "export_low", "export_high",
        F.coalesce("n_ingested", none).alias("n_ingested"), "latest_ingested", status.alias("status"))


def reconciled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and conflicting figures between the export and the uploads, by store and week.

    Uploaded records without a readable date are saved apart.
    """
    # Persisted, so that filters stay above the spread and validation runs on every core.
    checked = checked_requests(read_table(spark, tables_dir, "ingest_requests")).persist()
    uploads = uploaded_figures(checked).checkpoint()
    checked.unpersist()
    replace_table(uploads.filter("week is null").drop("week"), saved_path(spark, tables_dir, "undated_uploads"))
    return reconcile(clean_sales(read_raw_sales(spark, tables_dir)), uploads.filter("week is not null"))
