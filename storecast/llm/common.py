"""Pieces shared by the corpus operators: scratch tables, Arrow helpers, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.session import workspace

TEXT_SLICE_BYTES = 1 << 20
"""Text bytes that a Python task works on at once; a longer single text is worked on alone."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared scratch folder, and read back.

    Cuts the lineage: losing an executor later never repeats the work above.
    """
    path = workspace(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = TEXT_SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with at most ``max_bytes`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, base + max_bytes, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, laid end to end, and the n + 1 offsets between them (null: empty)."""
    column = pc.fill_null(column, pa.scalar("").cast(column.type)) if column.null_count else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a run of equal ``key`` values.

    The input is sorted by ``key``, so memory is bounded by ``rows`` and the largest group.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        keys = np.concatenate([b.column(key).to_numpy(zero_copy_only=False) for b in held])
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            table = pa.Table.from_batches(held)
            yield table.slice(0, cut).combine_chunks()
            held = table.slice(cut).to_batches()
            size -= cut
        else:
            rows = max(rows, 2 * size)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the graph of links a[i]-b[i] over 0..n-1: the smallest number each one can reach."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            break
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
    return root


def split_groups(rows: DataFrame, group: str, member: str, tile_rows: int) -> DataFrame:
    """Deal groups out as tiles so that every two members of a group meet in exactly one tile.

    A group of more than ``tile_rows`` rows is cut into parts by a hash of
    ``member``; each tile holds one part, or two parts to be compared with each
    other.  Adds ``tile`` (long), and ``left`` and ``right``: whether the row
    stands on that side of the tile's comparison (both in a tile of one part).
    """
    sizes = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > tile_rows)
             .select(group, F.ceil(F.col("_n") / tile_rows).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    return (rows.join(sizes, group, "left")
            .withColumn("_part", F.pmod(F.xxhash64(member, F.lit(7)), parts).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("tile", F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other")))
            .withColumn("left", F.col("_part") <= F.col("_other"))
            .withColumn("right", F.col("_part") >= F.col("_other"))
            .drop("_n", "_parts", "_part", "_other"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a long, b long)``.

    The component is the smallest node reachable.  Alternates two steps until
    nothing changes: hang every larger neighbour of a node on its smallest
    neighbour, then do the same with the smaller ones.  All state stays in
    shared tables; the number of rounds grows with the logarithm of the
    longest chain.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("u <> v").distinct())
    edges = stored(edges, "links")
    seen = None
    while True:
        sign = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sign == seen:
            break
        seen = sign
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
