"""Curation of raw weekly store sales into the staged and curated layers.

Order of the steps: normalise names, NaN to null, parse day-first dates (a
malformed date fails the job), drop rows missing store/date/sales, drop
returns, add calendar parts, then per store in (date, sales) order the 7-row
rolling mean and the 1- and 4-row lags, fill missing lags with the global mean
of sales and label rows above the exact global median.

The only shuffles are the range sort that numbers the series and the window
exchange on (block, store); mean and median are global aggregates computed
from the checkpointed sorted table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.dates import DAY_FIRST, parse_date_strict
from storecast.operators import cleaning, features, stats
from storecast.operators.series import POS, position_in_series
from storecast.schemas import CURATED_COLUMNS, RAW_SALES_SCHEMA, SALES_FIELDS
from storecast.session import saved_path
from storecast.sources.tables import read_table, table_path
from storecast.sources.versions import read_current, replace_table


def read_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export read with its declared schema (never inferred)."""
    return (spark.read.schema(RAW_SALES_SCHEMA).parquet(table_path(tables_dir, "weekly_store_sales"))
            .select(*SALES_FIELDS))


def clean_sales(raw: DataFrame, date_patterns: tuple[str, ...] = (DAY_FIRST,)) -> DataFrame:
    """Normalised, NaN-free rows with a parsed date, no missing keys, no returns."""
    df = cleaning.nan_to_null(cleaning.normalize_columns(raw))
    df = df.withColumn("date", parse_date_strict(F.col("date"), date_patterns))
    df = cleaning.drop_missing_keys(df)
    return cleaning.drop_returns(df)


def numbered_kept_rows(raw: DataFrame, date_patterns: tuple[str, ...] = (DAY_FIRST,)) -> DataFrame:
    """Kept rows with calendar parts, numbered in (store, date, sales) order
    and checkpointed; the shared input of every curated column."""
    return features.number_series(features.add_calendar(clean_sales(raw, date_patterns)))


def curate_numbered(numbered: DataFrame) -> DataFrame:
    """Curated columns over numbered kept rows; keeps ``_pos`` for ordering."""
    mean = numbered.agg(F.avg("weekly_sales")).first()[0]
    median = stats.exact_median(numbered, "weekly_sales")
    df = features.add_lags_and_rolling(numbered)
    if mean is not None:
        df = features.fill_lags(df, mean)
    df = features.label_above(df, median if median is not None else float("inf"))
    return df.select(*CURATED_COLUMNS, POS)


def curate(raw: DataFrame, date_patterns: tuple[str, ...] = (DAY_FIRST,)) -> DataFrame:
    """Raw weekly sales -> curated table (one row per kept raw row)."""
    return curate_numbered(numbered_kept_rows(raw, date_patterns)).drop(POS)


def write_layers(curated: DataFrame, staged_path: str, curated_path: str) -> DataFrame:
    """Replace the staged layer, then the curated layer in (store, date) order,
    and read the curated layer back."""
    staged = replace_table(curated.select(*CURATED_COLUMNS), staged_path)
    return replace_table(staged.orderBy("store", "date", "weekly_sales"), curated_path)


def load_or_rebuild(spark: SparkSession, curated_path: str, staged_path: str,
                    raw_loader) -> DataFrame:
    """The curated layer when present, else built from raw and saved.

    There is no staleness check: an existing layer is returned as it is.
    ``raw_loader()`` fails when the raw table is missing too.
    """
    layer = read_current(spark, curated_path)
    if layer is not None:
        return layer
    return write_layers(curate(raw_loader()), staged_path, curated_path)


def layer_paths(spark: SparkSession, tables_dir: str, name: str = "sales") -> tuple[str, str]:
    """Staged and curated layer folders of one source folder."""
    base = saved_path(spark, tables_dir, "layers", name)
    return posixpath.join(base, "staged"), posixpath.join(base, "curated")


# --- queries over a folder of tables -------------------------------------------------

def curated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the raw export and write the staged and curated layers."""
    staged, curated_path = layer_paths(spark, tables_dir)
    return write_layers(curate(read_raw_sales(spark, tables_dir)), staged, curated_path)


def curated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated layer of ``tables_dir``, built and saved on first use."""
    staged, curated_path = layer_paths(spark, tables_dir)
    return load_or_rebuild(spark, curated_path, staged,
                           lambda: read_raw_sales(spark, tables_dir))


def rewritten_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate, write both layers (replacing them) and read curated back."""
    staged, curated_path = layer_paths(spark, tables_dir, "rewrite")
    return write_layers(curate(read_raw_sales(spark, tables_dir)), staged, curated_path)


def parsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's store, date text and parsed date."""
    raw = read_table(spark, tables_dir, "weekly_store_sales")
    return raw.select("store", F.col("date").alias("date_text"),
                      parse_date_strict(F.col("date")).alias("date"))


def rows_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with store, date and sales present (NaN sales count as missing)."""
    return cleaning.drop_missing_keys(read_raw_sales(spark, tables_dir))


def rows_without_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with zero or positive sales."""
    return cleaning.drop_returns(read_raw_sales(spark, tables_dir))


def calendar_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every raw row with a date."""
    raw = read_raw_sales(spark, tables_dir).filter(F.col("date").isNotNull())
    df = raw.select("store", parse_date_strict(F.col("date")).alias("date"))
    return features.add_calendar(df)


def _kept_numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_kept_rows(read_raw_sales(spark, tables_dir))


def series_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept row's 1-based position within its store; the curated layer
    is saved in (store, date) order on the way."""
    numbered = _kept_numbered(spark, tables_dir)
    staged, curated_path = layer_paths(spark, tables_dir)
    write_layers(curate_numbered(numbered).drop(POS), staged, curated_path)
    return (position_in_series(numbered, features.SERIES_KEYS)
            .select("store", "date", "weekly_sales",
                    F.col("row_in_series").alias("row_in_store")))


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales over each kept row and up to six rows before it in its store."""
    df = features.add_lags_and_rolling(_kept_numbered(spark, tables_dir))
    return df.select("store", "date", "weekly_sales", "rolling_avg_7")


def sales_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales one and four rows back in the store, null where there is none."""
    df = features.add_lags_and_rolling(_kept_numbered(spark, tables_dir))
    return df.select("store", "date", "weekly_sales", "lag_1", "lag_4")


def filled_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lags with gaps filled by the global mean of kept sales."""
    numbered = _kept_numbered(spark, tables_dir)
    mean = numbered.agg(F.avg("weekly_sales")).first()[0]
    df = features.add_lags_and_rolling(numbered)
    if mean is not None:
        df = features.fill_lags(df, mean)
    return df.select("store", "date", "weekly_sales", "lag_1", "lag_4")


def median_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """high_sales against the exact global median of kept sales."""
    kept = features.add_calendar(clean_sales(read_raw_sales(spark, tables_dir))).checkpoint(eager=True)
    median = stats.exact_median(kept, "weekly_sales")
    df = features.label_above(kept, median if median is not None else float("inf"))
    return df.select("store", "date", "weekly_sales", "high_sales")


def approx_median_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """high_sales against an approximate median (rank error at most 0.1%).

    The cut is a one-row sketch aggregate joined back by broadcast, so the
    whole job stays a single lazy plan with no driver round trip.
    """
    kept = clean_sales(read_raw_sales(spark, tables_dir))
    cut = kept.agg(stats.approx_median(kept, "weekly_sales").alias("_cut"))
    df = kept.crossJoin(F.broadcast(cut))
    df = features.label_above(df, F.coalesce(F.col("_cut"), F.lit(float("inf"))))
    return df.select("store", "date", "weekly_sales", "high_sales")


def complete_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows with all twelve features and the label (training input)."""
    return cleaning.complete_cases(curate(read_raw_sales(spark, tables_dir)))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve model features of the complete curated rows, in model order."""
    return cleaning.select_features(complete_curated(spark, tables_dir))

