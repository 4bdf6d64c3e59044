"""Headed CSV exports of weekly sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storecast.operators.cleaning import nan_to_null
from storecast.session import path_exists


def first_existing(spark: SparkSession, candidates: Sequence[str]) -> str:
    """The first candidate path that exists; none existing fails the job."""
    for path in candidates:
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"no sales export at any of {list(candidates)}")


def read_sales_csv(spark: SparkSession, candidates: Sequence[str]) -> DataFrame:
    """Read the first existing headed CSV with inferred column types.

    Quotes are doubled inside quoted fields, empty fields read as null and
    NaN becomes null too.  Inference costs one extra pass over the file; jobs
    reading the same export repeatedly should pass a schema instead.
    """
    path = first_existing(spark, candidates)
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("escape", '"').option("nanValue", "NaN").option("mode", "FAILFAST")
          .csv(path))
    return nan_to_null(df)
