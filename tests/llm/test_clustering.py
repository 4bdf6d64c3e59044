"""Clustering against plain k-means, on vectors made up for the tests."""
import hashlib

import numpy as np

from storecast.llm.clustering import cluster_vectors, clustered_embeddings


def _plain(vectors, centroids, rounds):
    """Every distance in every round."""
    centroids = [list(map(int, c)) for c in centroids]
    for number in range(rounds + 1):
        squares = ((vectors[:, None].astype(object) - np.array(centroids, object)) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if number < rounds:
            for j in set(cluster.tolist()):
                own = vectors[cluster == j]
                centroids[j] = [int(s) // len(own) for s in own.astype(object).sum(axis=0)]
    return cluster.tolist(), squares.min(axis=1).tolist(), centroids


def test_clusters_equal_plain_k_means_and_skip_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-300, 300, (9, 6))
    vectors = np.concatenate([centres[rng.integers(0, 9, 700)] + rng.integers(-40, 40, (700, 6)),
                              np.repeat(centres[:1], 300, axis=0)])
    first = [*vectors[:11], vectors[0], np.full(6, 90_000)]   # a repeated one and one that stays empty
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())] + [(5, vectors[5].tolist(), "x")]
    table = spark.createDataFrame(rows, "id long, vector array<long>, cluster string").repartition(5)
    got, centroids = cluster_vectors(table, [list(map(int, c)) for c in first], rounds=6)
    cluster, distance, want = _plain(np.array([r[1] for r in rows]), first, 6)
    assert sorted((r["id"], r["cluster"], r["distance"]) for r in got.collect()) == sorted(
        zip((r[0] for r in rows), cluster, distance))
    assert centroids == want
    measured = got.agg({"n_measured": "sum"}).first()[0]
    assert measured < 0.5 * len(rows) * len(first) * 7


def test_large_components_stay_exact(spark):
    vectors = np.array([[10**8, 0], [10**8, 1], [-10**8, 3], [10**8, 3]])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<long>")
    got, centroids = cluster_vectors(table, vectors[:2].tolist(), rounds=2)
    cluster, distance, want = _plain(vectors, vectors[:2], 2)
    assert [tuple(r)[1:3] for r in got.orderBy("id").collect()] == list(zip(cluster, distance)) and centroids == want


def test_embeddings_of_other_kinds_take_no_part(spark, tmp_path):
    good = [[i / 7, -i / 3] for i in range(30)]
    odd = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(good + odd)],
                                  "vec_id long, embedding array<float>, distance int")
    for name, rows in (("some", table), ("none", table.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    got = {r["vec_id"]: r for r in clustered_embeddings(spark, f"{tmp_path}/some", k=4, width=2).collect()}
    whole = np.floor(np.array(good, np.float32).astype(float) * 64).astype(int)
    first = sorted(range(30), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:4]
    cluster, distance, centroids = _plain(whole, whole[first], 3)
    assert [(got[i]["cluster"], got[i]["distance"]) for i in range(30)] == list(zip(cluster, distance))
    assert len(got) == 30 and {r["inertia"] for r in got.values()} == {sum(distance)}
    for i, r in got.items():
        assert r["cluster_inertia"] == sum(d for c, d in zip(cluster, distance) if c == cluster[i])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[cluster[i]])).encode()).hexdigest()
    assert clustered_embeddings(spark, f"{tmp_path}/none").count() == 0
