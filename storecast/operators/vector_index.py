"""A saved index for approximate cosine search: inverted lists of product-quantised vectors.

Building fits cell centres and code books once, on a bounded sample.  Every
document is filed under its nearest centre with a short code: for each of
``parts`` slices of its offset from the centre, the number of the nearest of at
most 256 code words.  Documents that come later are coded with the same centres
and code books and appended, so nothing is rebuilt.  A search compares each query
with the codes in its nearest cells, and with full vectors only for its shortlist.
Both happen in the same task, so no shortlist is ever sent.
"""

from __future__ import annotations

import math
import posixpath

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.operators import knn
from storecast.sources.versions import current_version, make_current, new_version

SAMPLE_ROWS = 50_000
"""Vectors that centres and code books are fitted on, at most about."""

MAX_CELLS = 4096
CODE_WORDS = 256
PARTS = 16

_WORD = "part int, number int, word array<double>"
_FILED = "doc_id string, cell int, code array<short>, vec array<float>"


def _unit(vectors) -> np.ndarray:
    rows = np.array(list(vectors), np.float64)
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def _nearest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words * words).sum(axis=1) - 2 * rows @ words.T).argmin(axis=1)


def fit_words(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """At most ``k`` centres of ``rows`` by k-means; an empty cluster keeps its centre."""
    rows = rows[np.lexsort(rows.T)]
    words = rows[np.random.default_rng(seed).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(rows, words)
        counts = np.bincount(own, minlength=len(words))
        sums = np.stack([np.bincount(own, column, len(words)) for column in rows.T], axis=1)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def _fitted(rows: DataFrame, k: int) -> DataFrame:
    """Centres of each ``part`` of sampled ``rows`` (part, vec), one task a part."""
    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        words = fit_words(np.array(pdf["vec"].tolist(), np.float64), k)
        return pd.DataFrame({"part": key[0], "number": np.arange(len(words)), "word": list(words)})

    return rows.groupBy("part").applyInPandas(run, _WORD)


class _Books:
    """Centres and code books, a few hundred kilobytes that every task gets."""

    def __init__(self, rows: list):
        by_part: dict[int, list] = {}
        for part, _, word in sorted(rows):
            by_part.setdefault(part, []).append(word)
        self.centres = np.array(by_part.pop(-1), np.float64)
        self.words = [np.array(by_part[part], np.float64) for part in sorted(by_part)]
        self.bounds = np.cumsum([0, *(w.shape[1] for w in self.words)])

    def slices(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, a:b] for a, b in zip(self.bounds, self.bounds[1:])]

    def file(self, docs: DataFrame) -> DataFrame:
        """Cell and code of each document (doc_id, vec)."""
        def run(batches):
            for pdf in batches:
                if len(pdf):
                    rows = _unit(pdf["vec"])
                    cell = _nearest(rows, self.centres)
                    codes = [_nearest(r, w) for r, w in zip(self.slices(rows - self.centres[cell]), self.words)]
                    yield pd.DataFrame({"doc_id": pdf["doc_id"], "cell": cell.astype(np.int32),
                                        "code": list(np.stack(codes, axis=1).astype(np.int16)), "vec": pdf["vec"]})

        return docs.select("doc_id", F.col("vec").cast("array<float>").alias("vec")).mapInPandas(run, _FILED)

    def decoded(self, cell: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The vectors that cells and codes stand for."""
        rows = self.centres.astype(np.float32)[cell]
        for part, (a, b) in enumerate(zip(self.bounds, self.bounds[1:])):
            rows[:, a:b] += self.words[part].astype(np.float32)[code[:, part]]
        return rows


def _books(spark: SparkSession, version: str) -> _Books:
    return _Books([tuple(r) for r in spark.read.parquet(posixpath.join(version, "books")).collect()])


def _current(spark: SparkSession, path: str) -> str:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved vector index at {path}; build it first")
    return version


def build_index(docs: DataFrame, path: str, parts: int = PARTS) -> None:
    """Fit centres and code books on ``docs`` (doc_id, vec), file all of them, and put the index in use at ``path``.

    Vectors have one width and are neither zero nor hold a null.  There are
    about as many cells as the square root of the number of documents.
    """
    spark, version = docs.sparkSession, new_version(path)
    n = docs.count()
    share = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    unit = docs.filter(share < SAMPLE_ROWS / max(n, 1)).select(F.transform(
        "vec", lambda x: x / F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, y: a + y.cast("double") * y))).alias("vec"))
    sample = unit.select(F.lit(-1).alias("part"), "vec").checkpoint()
    cells = _fitted(sample, min(MAX_CELLS, max(1, round(math.sqrt(n))))).checkpoint()
    centres = np.array([r["word"] for r in cells.orderBy("number").collect()], np.float64)
    width = centres.shape[1] if len(centres) else 0
    bounds = np.linspace(0, width, min(parts, max(width, 1)) + 1).astype(int)

    def offsets(batches):
        for pdf in batches:
            if len(pdf):
                rows = np.array(pdf["vec"].tolist(), np.float64)
                apart = rows - centres[_nearest(rows, centres)]
                for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    yield pd.DataFrame({"part": part, "vec": list(apart[:, a:b])})

    books = _fitted(sample.mapInPandas(offsets, "part int, vec array<double>"), CODE_WORDS)
    cells.unionByName(books).write.parquet(posixpath.join(version, "books"))
    # Without documents there is nothing to file; the first ones added then start the index anew.
    filed = _books(spark, version).file(docs) if n else spark.createDataFrame([], _FILED)
    filed.write.parquet(posixpath.join(version, "documents"))
    make_current(spark, path, version)


def add_documents(docs: DataFrame, path: str) -> None:
    """Append ``docs`` (doc_id, vec) to the saved index; ids that it holds already are left as they are."""
    spark = docs.sparkSession
    version = _current(spark, path)
    held = spark.read.schema(_FILED).parquet(posixpath.join(version, "documents"))
    if held.isEmpty():
        build_index(docs, path)
        return
    new = docs.dropDuplicates(["doc_id"]).join(held.select("doc_id"), "doc_id", "left_anti")
    _books(spark, version).file(new).write.mode("append").parquet(posixpath.join(version, "documents"))


def search_index(queries: DataFrame, path: str, n_probe: int | None = None, per_hit: int = 8,
                 least: int = 40) -> DataFrame:
    """Top-k documents of the saved index for ``queries`` (qid, vec, k): qid, rank, doc_id, exact cosine score.

    A query visits ``n_probe`` cells, by default twice the square root of their
    number, and its ``per_hit * k`` best documents by code (``least`` at least)
    are scored exactly.
    """
    spark = queries.sparkSession
    version = _current(spark, path)
    held = spark.read.schema(_FILED).parquet(posixpath.join(version, "documents"))
    if held.isEmpty():
        return spark.createDataFrame([], "qid long, rank int, doc_id string, score double")
    books = _books(spark, version)
    n_probe = n_probe or max(4, math.ceil(2 * math.sqrt(len(books.centres))))
    n_probe = min(n_probe, len(books.centres))

    def best(asked: pa.Table, found: pa.Table):
        shown = books.decoded(found["_cell"].to_numpy(), knn.matrix(found, "code"))
        return knn.best_in_cells(asked, found, books.centres, n_probe, shown,
                                 np.maximum(per_hit * asked["k"].to_numpy(), least))

    tiles = knn.tile_counts(queries.count(), held.count(), spark.sparkContext.defaultParallelism,
                            knn.CELL_TILE_ROWS, knn.CELL_TILE_ROWS)
    return knn.tiled_top_k(queries.select("qid", "vec", "k"),
                           held.select("doc_id", "vec", "code", F.col("cell").alias("_cell")), tiles, best)
