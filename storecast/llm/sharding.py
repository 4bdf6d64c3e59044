"""Shards of near-equal size by sampled splitters.

A size-weighted sample of the sort keys gives quantile boundaries; records are
range-partitioned between them, overfull ranges are subdivided, and ranges are
dealt to the shards, the largest first.  Ranges that cut through one group stay
together as long as a shard can hold them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm.common import stored
from storecast.sources.tables import read_table

SAMPLES_PER_RANGE = 32
_HASHES = 1 << 40
_GROUP_DIGITS = 16


def _sampled_cuts(rows: DataFrame, cut: str, total: int, ranges: int, seed: int) -> list[str]:
    """About ``ranges - 1`` values of ``cut`` that split ``rows`` into equal sizes.

    A row is drawn with a chance in proportion to its size, by a hash of its
    key, so a repeated job draws the same rows.  About ``ranges *
    SAMPLES_PER_RANGE`` keys reach the driver, whatever the number of rows.
    """
    step = total / (ranges * SAMPLES_PER_RANGE)
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(_HASHES)) / _HASHES
    drawn = rows.filter(chance * step < F.col("size")).select(cut, "size").toPandas().sort_values(cut)
    if drawn.empty:
        return []
    # A row larger than a step is always drawn and stands for its own size.
    reached = np.maximum(drawn["size"].to_numpy(float), step).cumsum()
    at = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return sorted(set(drawn[cut].iloc[at]))


def _with_range(rows: DataFrame, cuts: list[str]) -> DataFrame:
    edges = np.array(cuts, dtype="S")

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        if not len(edges):
            return pd.Series(0, index=key.index)
        return pd.Series(np.searchsorted(edges, key.to_numpy().astype("S"), side="right"), index=key.index)

    return rows.withColumn("range", range_of("key"))


def deal_ranges(sizes: np.ndarray, joined: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each range: the largest goes first, always to the emptiest shard.

    ``joined`` is true where a range shares a group with the one before it.
    Such ranges go together unless they hold more than an even shard would.
    """
    unit = np.cumsum(~joined)
    whole = np.bincount(unit, sizes)[unit] <= sizes.sum() / shards
    unit = np.where(whole, unit, unit.max(initial=0) + 1 + np.arange(len(unit)))
    _, unit = np.unique(unit, return_inverse=True)
    weights = np.bincount(unit, sizes)
    loads, shard = [(0.0, i) for i in range(shards)], np.zeros(len(weights), int)
    for i in np.argsort(-weights, kind="stable"):
        load, shard[i] = loads[0]
        heapq.heapreplace(loads, (load + weights[i], int(shard[i])))
    return shard[unit]


def shard_by_size(records: DataFrame, group: str, ident: str, size: str, shards: int,
                  ranges_per_shard: int = 64, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), in place of columns of those names.

    ``group`` and ``ident`` are long columns: records are ordered by group,
    then ident.  Equal groups share a shard, unless they hold more than an even
    shard would.  Shard sizes differ by about one range.  ``size`` is a positive long.  Null keys sort as one
    group of their own; repeated rows get slots of their own; an empty table
    gives an empty result.  The records are written to scratch once, so pass
    the columns that are needed.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    hexed = [F.lpad(F.coalesce(F.hex(F.col(c).cast("long")), F.lit("")), _GROUP_DIGITS, " ") for c in (group, ident)]
    rows = stored(records.select(F.struct("*").alias("record"), hexed[0].alias("head"),
                                 F.concat(*hexed).alias("key"), F.col(size).cast("long").alias("size")), "shard_rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    cuts = _sampled_cuts(rows, "head", total, ranges, seed)
    while True:
        ranged = _with_range(rows, cuts)
        sizes = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).toPandas()
        full = sizes[(sizes["size"] > 2 * total / ranges) & (sizes["rows"] > 1)]
        if full.empty:
            break
        inside = ranged.filter(F.col("range").isin(full["range"].tolist()))
        parts = int(np.ceil(full["size"].sum() * ranges / total)) + len(full)
        finer = sorted({*cuts, *_sampled_cuts(inside, "key", int(full["size"].sum()), parts, seed + 1)})
        if len(finer) == len(cuts):
            break
        cuts = finer
    sizes = sizes.sort_values("range")
    # A boundary of more than a group's digits lies inside that group.
    inner = np.array([False] + [len(c) > _GROUP_DIGITS for c in cuts])
    at = sizes["range"].to_numpy()
    joined = np.array([bool(i) and inner[at[i - 1] + 1:r + 1].all() for i, r in enumerate(at)], bool)
    sizes["shard"] = deal_ranges(sizes["size"].to_numpy(float), joined, shards)
    sizes["first"] = sizes.groupby("shard")["rows"].cumsum() - sizes["rows"]
    # One row per range: bounded by the number of ranges asked for.
    places = spark.createDataFrame([tuple(map(int, r)) for r in sizes[["range", "shard", "first"]].to_numpy()],
                                   "range int, shard int, first long")
    order = Window.partitionBy("range").orderBy("key")
    return (ranged.withColumn("at", F.row_number().over(order) - 1).join(F.broadcast(places), "range")
            .select("record.*", "shard", (F.col("first") + F.col("at")).alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot; sizes are UTF-8 bytes plus one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies"))
    placed = shard_by_size(docs, "copies", "doc_id", "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
