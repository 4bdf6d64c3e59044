"""Near-duplicate embeddings by a range join along the axis of largest spread.

Unit vectors with cosine c lie at distance sqrt(2 - 2c), and no further apart
along any axis.  The vectors are cut into ranges of like size along one axis;
every two ranges within that distance meet in one task, which compares their
vectors by matrix products and verifies what it finds in double precision.
A vector travels once for each range it may have a neighbour in, so ranges are
as large as a task's memory allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.common import connected_components, local_roots, stored
from storecast.llm.vectors import finite, matrix
from storecast.sources.tables import read_table

_ROUNDING = 1e-5
_VERIFIED_AT_ONCE = 1 << 15
_COMPARED_AT_ONCE = 1 << 23
_LEAST_ROWS = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _widest_axis(vectors: DataFrame, width: int) -> np.ndarray:
    """The axis along which the unit vectors spread most."""
    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(matrix(batch.column("vector"), width))
                total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "sum"])

    sums = vectors.select("vector").mapInArrow(run, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum"))
    moment = np.zeros(width * width)
    for row in sums.collect():
        moment[row["at"]] = row["sum"]
    return np.linalg.eigh(moment.reshape(width, width))[1][:, -1]


def _ranges(n: int, range_rows: int, cores: int) -> int:
    """Ranges of at most about ``range_rows`` rows, and enough for every core to get a pair of them."""
    busy = int(np.ceil(np.sqrt(4 * cores)))
    return max(-(-n // range_rows), min(busy, -(-n // min(_LEAST_ROWS, range_rows))), 1)


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, range_rows: int = 1 << 16) -> DataFrame:
    """Links among distinct ``vectors`` (``node`` long, ``copies`` long, ``vector`` array).

    Returns ``node``, ``links`` (rows it is linked with, copies of the others
    counted) and ``root`` (a node of the same component), possibly several rows
    per node.  Every pair of vectors meets in one task at most.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = width or 1
    axis, reach = _widest_axis(vectors, width), np.sqrt(2 - 2 * cosine)
    # Vectors at the same place on the axis are spread a little, so that they fill several ranges.
    spread = reach / 64
    reach = (reach + spread) * (1 + _ROUNDING)
    doubtful = max(_ROUNDING, width * 2.0 ** -22)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                at = _unit(matrix(batch.column("vector"), width)) @ axis
                at += spread * (batch.column("shift").to_numpy() / 1024)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "copies", "vector")), pa.array(at)],
                                                 ["node", "copies", "vector", "at"])

    shifted = vectors.select("node", "copies", "vector", F.pmod(F.xxhash64("node"), F.lit(1024)).alias("shift"))
    placed = stored(shifted.mapInArrow(place, "node long, copies long, vector array<float>, at double"), "places")
    parts = _ranges(n, range_rows, vectors.sparkSession.sparkContext.defaultParallelism)
    cuts = placed.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 and n else []
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")

    def part(at):
        return F.size(F.filter(bounds, lambda cut: cut < at))

    # Ranges i <= j meet in tile j * (j + 1) / 2 + i.
    own, other = F.col("own"), F.col("other")
    low, high = F.least(own, other), F.greatest(own, other)
    tiles = (placed.withColumn("own", part(F.col("at")))
             .withColumn("other", F.explode(F.sequence(part(F.col("at") - reach), part(F.col("at") + reach))))
             .select((high * (high + 1) / 2 + low).cast("int").alias("tile"), (own <= other).alias("left"),
                     (own >= other).alias("right"), "node", "copies", "vector"))

    def compare(table: pa.Table) -> pa.RecordBatch:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        left, right = (np.flatnonzero(table[c].to_numpy()) for c in ("left", "right"))
        both = len(left) == len(right) == len(node)
        unit = _unit(matrix(table["vector"], width))
        rough = unit.astype(np.float32)
        facing = rough[right].T
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        step = max(1, _COMPARED_AT_ONCE // max(len(right), 1))
        for start in range(0, len(left), step):
            some = left[start:start + step]
            # Within one range, each pair is looked at from its first row.
            first = start if both else 0
            i, j = np.divmod(np.flatnonzero(rough[some] @ facing[:, first:] >= cosine - doubtful), len(right) - first)
            i, j = some[i], right[j + first]
            if both:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), _VERIFIED_AT_ONCE):
                a, c = i[at:at + _VERIFIED_AT_ONCE], j[at:at + _VERIFIED_AT_ONCE]
                near = np.einsum("ij,ij->i", unit[a], unit[c]) >= cosine
                a, c = a[near], c[near]
                np.add.at(links, a, copies[c])
                np.add.at(links, c, copies[a])
                root = local_roots(len(node), np.concatenate([np.arange(len(node)), a]), np.concatenate([root, c]))
        found = links > 0
        return pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(links[found]),
                                           pa.array(node[root[found]])], ["node", "links", "root"])

    def run(batches):
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    # One partition holds one tile.
    return (tiles.repartitionById(parts * (parts + 1) // 2, F.col("tile"))
            .mapInArrow(run, "node long, links long, root long"))


def near_duplicate_vectors(table: DataFrame, id_col: str, vector_col: str, cosine: float = 0.95) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept`` of every vector.

    Equal vectors are joined once, as a class.  Vectors that are null, zero or
    hold null or non-finite numbers link with nothing; shorter ones count as
    padded with zeros; rows without an id link nothing; an empty table gives an
    empty result; other columns are ignored.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    sound = finite("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    classes = stored(rows.filter(F.col("vector").isNotNull()).groupBy("vector")
                     .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "vector_classes")
    links = stored(linked_vectors(classes.filter("node is not null"), cosine), "vector_links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = (classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(components, "node", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (rows.join(counted, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def deduplicated_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings at cosine 0.95."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
