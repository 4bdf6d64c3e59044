import posixpath

import pytest


def test_search_stream_equals_batch(spark, sf01):
    from storecast.plans import retrieval
    from storecast.streaming import search_stream

    got = search_stream.streamed_answers(spark, sf01).collect()
    want = retrieval.searched_documents(spark, sf01).collect()
    assert sorted((r.query_id, r.rank, r.content) for r in got) == \
        sorted((r.query_id, r.rank, r.content) for r in want)


def _records(spark, sales):
    rows = [(i, 0, 1, "1-1-2021", float(x)) for i, x in enumerate(sales)]
    return spark.createDataFrame(rows, "request_id long, record_index int, store int, date string, weekly_sales double")
