"""Calendar, rolling, lag and label features of the weekly sales series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.functions.dates import calendar_parts
from storecast.operators import series

# Within a store, rows are taken in date order, then by sales; the remaining
# columns only make the order total so reruns pick the same row for each
# position when a store-week was sent twice.
SERIES_KEYS = ("store",)
SERIES_ORDER = ("date", "weekly_sales", "holiday_flag", "temperature",
                "fuel_price", "cpi", "unemployment")


def add_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Append day_of_week (Monday 0), month, quarter, ISO week and year."""
    parts = calendar_parts(F.col(date))
    return df.select("*", *[c.alias(name) for name, c in parts.items()])


def number_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                  order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Globally number the rows in (keys, order) order; see ``series``."""
    return series.number_rows(df, [*keys, *order])


def add_lags_and_rolling(numbered: DataFrame, value: str = "weekly_sales",
                         keys: Sequence[str] = SERIES_KEYS, lags: Sequence[int] = (1, 4),
                         window: int = 7, block_rows: int = series.DEFAULT_BLOCK_ROWS,
                         include_current: bool = True) -> DataFrame:
    """Per series, ``lag_<n>`` (null before the n-th row) and
    ``rolling_avg_<window>``, the mean over the row and up to ``window - 1``
    rows before it.  Rows count, not calendar weeks.

    The default mean includes the row's own sales, which also define the
    label, so a model fed with it sees part of its target.  With
    ``include_current=False`` the mean covers the ``window`` rows before the
    row instead (null on a series' first row)."""
    lookback = max(max(lags), window if not include_current else window - 1)
    rows = series.blocked_window_input(numbered, lookback, block_rows)
    w = series.series_window(keys)
    v = F.col(value)
    added = {f"lag_{n}": F.lag(v, n).over(w) for n in lags}
    frame = w.rowsBetween(-(window - 1), 0) if include_current else w.rowsBetween(-window, -1)
    added[f"rolling_avg_{window}"] = F.avg(v).over(frame)
    out = rows.select("*", *[c.alias(n) for n, c in added.items()])
    return series.drop_halo(out).drop(series.BLOCK)


def fill_lags(df: DataFrame, fill_value, lags: Sequence[str] = ("lag_1", "lag_4")) -> DataFrame:
    """Replace missing lags with ``fill_value`` (a number or a column)."""
    fill = fill_value if not isinstance(fill_value, (int, float)) else F.lit(float(fill_value))
    return df.withColumns({c: F.coalesce(F.col(c), fill) for c in lags})


def label_above(df: DataFrame, cut, value: str = "weekly_sales", out: str = "high_sales") -> DataFrame:
    """``out`` is 1 when ``value`` is strictly above ``cut``, else 0."""
    cut_col = cut if not isinstance(cut, (int, float)) else F.lit(float(cut))
    return df.withColumn(out, F.when(F.col(value) > cut_col, 1).otherwise(0).cast("int"))
