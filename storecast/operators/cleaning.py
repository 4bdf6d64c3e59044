"""Row and column cleaning steps of the sales and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.schemas import FEATURES, LABEL


def normal_name(name: str) -> str:
    """Trim, lower-case and turn each inner space into an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normal name; values and order are unchanged.

    Two columns that normalise to one name make the job fail, as the later
    steps address columns by name.
    """
    names = [normal_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def _missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into null, so means and filters skip them."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = ("date", "weekly_sales", "store")) -> DataFrame:
    """Drop rows lacking any key column; a NaN counts as missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for k in keys:
        present = ~_missing(F.col(k), types[k])
        cond = present if cond is None else cond & present
    return df.filter(cond)


def drop_returns(df: DataFrame, sales: str = "weekly_sales") -> DataFrame:
    """Keep rows whose sales are zero or positive; null and NaN drop too."""
    c = F.col(sales)
    return df.filter(c.isNotNull() & ~F.isnan(c) & (c >= 0))


def complete_cases(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows with every model feature and the label present (training input)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for k in list(features) + [label]:
        present = ~_missing(F.col(k), types[k])
        cond = present if cond is None else cond & present
    return df.filter(cond)


def select_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Project the model features in model order; a missing one fails."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing from input: {missing}")
    return df.select(*features)
