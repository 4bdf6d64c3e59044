"""Exact top-k by inner product with a three-phase uniform threshold.

A score is the sum of partial scores over slices of the dimensions.  Phase one
gathers the best entries of every slice's local list and takes the k-th best
of their scores as a cutoff that no answer can fall below.  A total of at
least the cutoff needs one partial of at least cutoff / slices, so phase two
collects just the entries above that uniform threshold whose upper bound still
reaches the cutoff, and phase three resolves their scores exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm.common import stored, whole_groups
from storecast.llm.vectors import finite, matrix
from storecast.sources.tables import read_table

_EXACT = 1 << 52
_NONE = -(1 << 63)


def _partials(asks: np.ndarray, rows: np.ndarray, slices: int) -> np.ndarray:
    """Whole-number partial scores, slice by slice: (slices, queries, candidates)."""
    parts = np.array_split(np.arange(asks.shape[1]), slices)
    size = int(np.abs(asks).max(initial=0)) * int(np.abs(rows).max(initial=0)) * asks.shape[1]
    # Doubles add whole numbers exactly up to 2^53; beyond that, longs do.
    kind = np.float64 if size < _EXACT else np.int64
    return np.stack([asks[:, p].astype(kind) @ rows[:, p].astype(kind).T for p in parts]).astype(np.int64)


def _best(score: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of ``among``: highest score first, ties by smaller id."""
    order = np.lexsort((ids[among], -score[among]))[:k]
    return among[order]


def _tiles(vectors: DataFrame, queries: DataFrame, tile_rows: int, query_rows: int) -> DataFrame:
    """Every block of queries beside every block of candidates, one tile for each two."""
    n_rows = -(-max(vectors.count(), 1) // tile_rows)
    n_asks = -(-max(queries.count(), 1) // query_rows)

    def place(df: DataFrame, own: int, others: int, asks: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        dealt = df.withColumn("_own", block).withColumn("_other", other)
        pair = ("_own", "_other") if asks else ("_other", "_own")
        return (dealt.withColumn("tile", F.col(pair[0]).cast("long") * n_rows + F.col(pair[1]))
                .withColumn("asks", F.lit(asks)).drop("_own", "_other"))

    both = place(vectors.withColumn("cutoff", F.lit(None).cast("long")), n_rows, n_asks, False).unionByName(
        place(queries, n_asks, n_rows, True))
    return both.repartition(n_rows * n_asks, "tile").sortWithinPartitions("tile")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, slices: int = 4,
                       tile_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, itself left out.

    Both tables hold ``id`` (long) and ``vector`` (array of whole numbers).
    Returns ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the
    smaller id; a query gets fewer rows if there are fewer candidates.
    Vectors shorter than the longest count as padded with zeros, other columns
    are ignored, and an empty table gives no rows.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    slices = min(slices, width)

    def search(first_phase: bool):
        def run(batches):
            for table in whole_groups(batches, "tile", 1):
                tiles, starts = np.unique(table["tile"].to_numpy(), return_index=True)
                for start, end in zip(starts, np.append(starts[1:], len(table))):
                    part = table.slice(start, end - start)
                    ask = part["asks"].to_numpy()
                    values, ids = matrix(part["vector"], width), part["id"].to_numpy()
                    cutoff = pc.fill_null(part["cutoff"], _NONE).to_numpy()[ask]
                    yield from scan(values[ask], ids[ask], cutoff, values[~ask], ids[~ask])

        def scan(asks, query, cutoff, rows, ids):
            found = []
            for begin in range(0, len(asks), 64):
                partial = _partials(asks[begin:begin + 64], rows, slices)
                for i in range(partial.shape[1]):
                    own, score = partial[:, i], partial[:, i].sum(axis=0)
                    others = ids != query[begin + i]
                    least = cutoff[begin + i]
                    if first_phase:
                        listed = [np.argpartition(-p, min(k, len(p) - 1))[:k + 1] for p in own if len(p)]
                        among = np.unique(np.concatenate(listed)) if listed else np.empty(0, np.int64)
                        among = among[others[among]]
                    elif least == _NONE:
                        among = np.flatnonzero(others)
                    else:
                        even = -(-least // slices)
                        among = np.flatnonzero((own >= even).any(axis=0) & others)
                        bound = np.maximum(own[:, among], even).sum(axis=0)
                        among = among[bound >= least]
                        among = among[score[among] >= least]
                    best = _best(score, ids, among, k)
                    found.append((np.full(len(best), query[begin + i]), ids[best], score[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])
        return run

    def ranked(tiles: DataFrame, first_phase: bool) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = tiles.mapInArrow(search(first_phase), "query_id long, vec_id long, score long")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    blank = queries.withColumn("cutoff", F.lit(None).cast("long"))
    lists = ranked(_tiles(vectors, blank, tile_rows, query_rows), True)
    cutoffs = stored(lists.filter(F.col("rank") == k).select(F.col("query_id").alias("id"),
                                                             F.col("score").alias("cutoff")), "cutoffs")
    found = ranked(_tiles(vectors, queries.join(cutoffs, "id", "left"), tile_rows, query_rows), False)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """For each embedding whose id is divisible by ``every``: its ``k`` highest scores among all others.

    Components are scaled by 1,024 and rounded down.  Vectors that are null or
    hold null or non-finite numbers take no part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = stored(read_table(spark, tables_dir, "embeddings").filter(finite("embedding") & F.col("vec_id").isNotNull())
                     .select(F.col("vec_id").alias("id"), scaled.alias("vector")), "vectors")
    return top_inner_products(vectors, vectors.filter(F.col("id") % every == 0), k)
