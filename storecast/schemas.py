"""Schemas and fixed names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw weekly sales export, in file column order.
RAW_SALES_SCHEMA = T.StructType([
    T.StructField("store", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("weekly_sales", T.DoubleType()),
    T.StructField("holiday_flag", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("fuel_price", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
])

SALES_FIELDS = [f.name for f in RAW_SALES_SCHEMA.fields]

# Columns the curation adds, in output order.
CALENDAR_COLUMNS = ["day_of_week", "month", "quarter", "week_of_year", "year"]
DERIVED_COLUMNS = ["rolling_avg_7", "lag_1", "lag_4"]
LABEL = "high_sales"

CURATED_COLUMNS = SALES_FIELDS + CALENDAR_COLUMNS + DERIVED_COLUMNS + [LABEL]

# The classifier's twelve inputs, in the order the model expects them.
FEATURES = [
    "day_of_week", "month", "quarter", "week_of_year",
    "holiday_flag", "temperature", "fuel_price", "cpi",
    "unemployment", "rolling_avg_7", "lag_1", "lag_4",
]

FEATURE_TYPES = {
    "day_of_week": T.IntegerType(), "month": T.IntegerType(), "quarter": T.IntegerType(),
    "week_of_year": T.IntegerType(), "holiday_flag": T.IntegerType(),
    "temperature": T.DoubleType(), "fuel_price": T.DoubleType(), "cpi": T.DoubleType(),
    "unemployment": T.DoubleType(), "rolling_avg_7": T.DoubleType(),
    "lag_1": T.DoubleType(), "lag_4": T.DoubleType(),
}

INPUT_DATA_TYPE = T.StructType([T.StructField(n, FEATURE_TYPES[n]) for n in FEATURES])

# Readable class names of the classifier's two outcomes.
CLASS_LABELS = {0: "Low Sales Day", 1: "High Sales Day"}
REPORT_CLASS_NAMES = {0: "Low Sales", 1: "High Sales"}

# Width of the vectors in the knowledge index.
VECTOR_WIDTH = 64

CHAT_TURN = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])
