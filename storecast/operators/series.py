"""Row-counted windows over per-store series that stay balanced under skew.

A plain ``Window.partitionBy("store")`` sends a whole store to one task, so a
store holding a large share of all rows (or one store-week uploaded many times)
becomes a straggler.  The features here only look a few rows back, so the
series is cut into fixed-size blocks of the global sort order instead:

1. ``number_rows`` range-sorts the table by (series key, order keys), which
   splits even a single hot key across many partitions, and gives every row
   its exact global position.  The positions come from per-partition counts, a
   table with one row per partition, so the only broadcast has a known size.
2. ``blocked_window_input`` cuts the positions into blocks of ``block_rows``
   rows and copies the last ``lookback`` rows of each block into the next one.
   A window partitioned by (block, series key) then sees every row it needs,
   and no window partition holds more than ``block_rows + lookback`` rows.

The sorted table is checkpointed to the shared checkpoint folder, which fixes
the row order for both uses and cuts the lineage for recovery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
BLOCK = "_block"
HALO = "_halo"

DEFAULT_BLOCK_ROWS = 1 << 20


def number_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in the global ``order``.

    Ties must be broken by the caller when they matter: rows equal in every
    order key get consecutive positions in an unspecified order.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition: a table bounded by the partition count, collected
    # once and joined back by broadcast.
    sizes = (tagged.groupBy("_part")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_mono0"))
             .orderBy("_part").collect())
    offsets, start = [], 0
    for r in sizes:
        offsets.append((r["_part"], start, r["_mono0"]))
        start += r["_n"]
    table = df.sparkSession.createDataFrame(offsets, "_part int, _start long, _mono0 long")
    return (tagged.join(F.broadcast(table), "_part")
            .withColumn(POS, F.col("_start") + F.col("_mono") - F.col("_mono0"))
            .drop("_part", "_mono", "_start", "_mono0"))


def blocked_window_input(numbered: DataFrame, lookback: int,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows with ``_block`` plus halo copies of each block's last ``lookback`` rows."""
    if block_rows <= lookback:
        raise ValueError("block_rows must exceed lookback")
    home = (numbered.withColumn(BLOCK, F.floor(F.col(POS) / block_rows))
            .withColumn(HALO, F.lit(False)))
    halo = (home.filter(F.pmod(F.col(POS), F.lit(block_rows)) >= block_rows - lookback)
            .withColumn(BLOCK, F.col(BLOCK) + 1)
            .withColumn(HALO, F.lit(True)))
    return home.unionByName(halo)


def series_window(keys: Sequence[str]) -> Window:
    """Window over one block of one series, in global order."""
    return Window.partitionBy(BLOCK, *keys).orderBy(POS)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(HALO)


def position_in_series(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``row_in_series``, the 1-based position of each row within its key.

    The first position of each key is the minimum ``_pos`` over its rows; it
    is found per (block, key) first, so the join back to the rows is on a key
    that holds at most one block of rows.
    """
    with_block = numbered.withColumn(BLOCK, F.floor(F.col(POS) / DEFAULT_BLOCK_ROWS))
    per_block = with_block.groupBy(BLOCK, *keys).agg(F.min(POS).alias("_first_in_block"))
    per_key = per_block.groupBy(*keys).agg(F.min("_first_in_block").alias("_first"))
    starts = per_block.join(per_key, list(keys)).select(BLOCK, *keys, "_first")
    return (with_block.join(starts, [BLOCK, *keys])
            .withColumn("row_in_series", (F.col(POS) - F.col("_first") + 1).cast("int"))
            .drop("_first", BLOCK))
