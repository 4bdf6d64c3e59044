import numpy as np
import pytest


def _frames(spark, queries, docs):
    q = spark.createDataFrame([(i, list(map(float, v)), k) for i, v, k in queries], "qid long, vec array<double>, k int")
    d = spark.createDataFrame([(i, list(map(float, v))) for i, v in docs], "doc_id string, vec array<double>")
    return q, d


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_recall(spark, data_dir, sf):
    from storecast.plans import retrieval

    folder = f"{data_dir}/{sf}"
    exact = retrieval.cosine_hits(spark, folder).collect()
    approx = retrieval.approx_cosine_hits(spark, folder).collect()
    want, got = {}, {}
    for r in exact:
        want.setdefault(r.query_id, set()).add(r.doc_id)
    for r in approx:
        got.setdefault(r.query_id, set()).add(r.doc_id)
    recall = np.mean([len(want[q] & got.get(q, set())) / len(want[q]) for q in want])
    assert recall >= 0.9


def test_search_answers_agree_with_exact_hits(spark, sf01):
    from storecast.plans import retrieval

    answers = retrieval.searched_documents(spark, sf01)
    hits = retrieval.cosine_hits(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/knowledge_docs.parquet")
    with_vec = spark.read.parquet(f"{sf01}/search_requests.parquet").filter("query_vector IS NOT NULL")
    expected = {(r.query_id, r.rank, r.content) for r in
                retrieval.with_text(hits, docs).join(with_vec.select("query_id"), "query_id").collect()}
    got = {(r.query_id, r.rank, r.content) for r in
           answers.join(with_vec.select("query_id"), "query_id").collect()}
    assert got == expected
    ranks = {}
    for r in answers.collect():
        ranks.setdefault(r.query_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())
