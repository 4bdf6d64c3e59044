"""Lloyd's k-means on whole-number vectors, skipping distances by norm-of-sum bounds.

Every vector keeps an upper bound on the distance to its own centroid and a
lower bound for every other one, each with the round in which it was measured.
All earlier centroids are retained (rounds x centroids x width numbers), so a
bound is loosened by how far its centroid lies from where it was then: the norm
of the total displacement, which is never more than the drifts of the rounds
summed up.  Where the bounds can't tell, the distances are measured anew.  All
distances and means are whole numbers, so results don't depend on partitioning.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.common import stored
from storecast.llm.vectors import finite, matrix
from storecast.sources.tables import read_table

_ROWS = 4096
_ROUNDING = 1e-9
_STATE = ("id long, vector array<long>, cluster int, distance long, upper double, upper_at int, "
          "lower array<double>, lower_at array<int>, n_measured long")


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of paired rows; fails where they could exceed 63 bits."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if vectors.shape[-1] * (2 * int(largest)) ** 2 >= 1 << 63:
        raise OverflowError("components too large for squared distances of 63 bits")
    apart = vectors - centroids
    return np.einsum("...i,...i->...", apart, apart)


def first_assignment(vectors: np.ndarray, centroids: np.ndarray) -> dict[str, np.ndarray]:
    """Measure every distance once; the nearest centroid wins, ties go to the smaller number."""
    squares = np.stack([_squares(vectors, c) for c in centroids], axis=1)
    cluster = squares.argmin(axis=1)
    distance = squares[np.arange(len(vectors)), cluster]
    return {"cluster": cluster, "distance": distance, "upper": np.sqrt(distance),
            "upper_at": np.zeros(len(vectors), np.int64), "lower": np.sqrt(squares),
            "lower_at": np.zeros(squares.shape, np.int64),
            "n_measured": np.full(len(vectors), len(centroids))}


def reassign(vectors: np.ndarray, state: dict[str, np.ndarray], history: np.ndarray) -> dict[str, np.ndarray]:
    """The state under the newest centroids of ``history`` (rounds, centroids, width).

    ``distance`` is that of the last measurement; ``settle`` brings it up to date.
    """
    now, k = len(history) - 1, history.shape[1]
    moved = np.sqrt(_squares(history, history[now]).astype(np.float64))
    state = {name: values.copy() for name, values in state.items()}
    rows, own, numbers = np.arange(len(vectors)), state["cluster"], np.arange(k)
    upper = state["upper"] + moved[state["upper_at"], own]
    lower = state["lower"] - moved[state["lower_at"], numbers]
    slack = _ROUNDING * (1 + state["lower"] + moved[state["lower_at"], numbers])

    def doubtful(among: np.ndarray) -> np.ndarray:
        near = lower[among] - slack[among] <= upper[among, None] * (1 + _ROUNDING)
        near[np.arange(len(among)), own[among]] = False
        return near

    among = rows[doubtful(rows).any(axis=1)]
    exact = _squares(vectors[among], history[now][own[among]])
    state["distance"][among], state["upper_at"][among] = exact, now
    state["upper"][among] = upper[among] = np.sqrt(exact)
    state["n_measured"][among] += 1

    at, other = np.nonzero(doubtful(among))
    row = among[at]
    measured = _squares(vectors[row], history[now][other])
    state["lower"][row, other], state["lower_at"][row, other] = np.sqrt(measured), now
    np.add.at(state["n_measured"], row, 1)
    # The old centroid's exact distance becomes its lower bound, should another one win.
    state["lower"][among, own[among]], state["lower_at"][among, own[among]] = state["upper"][among], now
    order = np.lexsort((np.append(other, own[among]), np.append(measured, exact), np.append(row, among)))
    first = np.unique(np.append(row, among)[order], return_index=True)[1]
    best = order[first]
    state["cluster"][among] = np.append(other, own[among])[best]
    state["distance"][among] = np.append(measured, exact)[best]
    state["upper"][among] = np.sqrt(state["distance"][among])
    return state


def settle(vectors: np.ndarray, state: dict[str, np.ndarray], centroids: np.ndarray) -> dict[str, np.ndarray]:
    """Exact distances of all vectors to their own centroid."""
    return state | {"distance": _squares(vectors, centroids[state["cluster"]])}


def _assigned(points: DataFrame, history: list[list[list[int]]], last: bool) -> DataFrame:
    """One round over a table of ``id``, ``vector`` and, after the first round, the state."""
    known = np.array(history, np.int64)
    k, width = known.shape[1:]
    fields = ("cluster", "distance", "upper", "upper_at", "n_measured")

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                vectors = matrix(part["vector"], width).astype(np.int64)
                if len(known) == 1:
                    state = first_assignment(vectors, known[0])
                else:
                    state = {f: part[f].to_numpy(zero_copy_only=False).astype(np.float64 if f == "upper" else np.int64)
                             for f in fields}
                    state |= {f: matrix(part[f], k) for f in ("lower", "lower_at")}
                    state = reassign(vectors, state, known)
                if last:
                    state = settle(vectors, state, known[-1])
                yield pa.RecordBatch.from_arrays([
                    part["id"], part["vector"], pa.array(state["cluster"].astype(np.int32)),
                    pa.array(state["distance"]), pa.array(state["upper"]), pa.array(state["upper_at"].astype(np.int32)),
                    _lists(state["lower"]), _lists(state["lower_at"].astype(np.int32)), pa.array(state["n_measured"])],
                    ["id", "vector", "cluster", "distance", "upper", "upper_at", "lower", "lower_at", "n_measured"])

    return points.mapInArrow(run, _STATE)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _means(assigned: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Componentwise floor(sum / count) of every cluster; an empty one keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    new = list(centroids)
    # One row per cluster.
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        new[row[0]] = [total // row[1] for total in row[2:]]
    return new


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]],
                    rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (``id`` long, ``vector`` array of whole numbers) from given first centroids.

    Each round assigns every vector to its nearest centroid and moves the
    centroids to the floored means; then all are assigned once more.  Returns
    ``id``, ``cluster``, ``distance`` (squared) and ``n_measured`` (distances
    computed in search of the nearest centroid), and the final centroids.
    Vectors all have the centroids' width and hold no null.  Equal distances
    go to the smaller cluster number; repeated rows are clustered each; no
    vectors give no rows; other columns are ignored.  Squared distances that
    could exceed 63 bits fail the job.
    """
    state = vectors.select("id", F.col("vector").cast("array<long>").alias("vector"))
    history = [centroids]
    for number in range(rounds):
        state = stored(_assigned(state, history, last=False), "clusters")
        history.append(_means(state, history[-1]))
    last = stored(_assigned(state, history, last=True).select("id", "cluster", "distance", "n_measured"), "clusters")
    return last, history[-1]


def clustered_embeddings(spark: SparkSession, tables_dir: str, k: int = 16, rounds: int = 3, scale: int = 64,
                         width: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the embeddings of ``width`` finite components, scaled and rounded down to whole numbers.

    The first centroids are the ``k`` vectors whose id, behind the seed, has
    the smallest SHA-256.  Other vectors (null, of another width, or holding
    null or non-finite numbers) give no row.  With fewer than ``k`` vectors
    there are as many clusters.  Adds each cluster's and the whole table's
    summed distance, and a digest of the final centroid.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = (read_table(spark, tables_dir, "embeddings")
            .filter(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & finite("embedding"))
            .select(F.col("vec_id").alias("id"), whole.alias("vector")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [list(r["vector"]) for r in rows.orderBy(order, "vector").limit(k).collect()]
    if not first:
        first = [[0] * width]
    found, centroids = cluster_vectors(rows, first, rounds)
    # One row per cluster.
    sums = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256", "n_measured"))
