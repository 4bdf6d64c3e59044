import datetime as dt
import json
import math

import numpy as np
import pandas as pd
from storecast.plans import retrieval


def _py_value(v):
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def test_chunks_match_python_rendering(spark, sf01):
    catalog = spark.read.parquet(f"{sf01}/product_catalog.parquet")
    got = [r.chunk for r in retrieval.catalog_chunks(catalog).collect()]
    want = []
    for r in catalog.collect():
        want.append(" | ".join(f"{k}: {_py_value(v)}" for k, v in r.asDict().items()
                               if v is not None and not (isinstance(v, float) and math.isnan(v))))
    assert sorted(got) == sorted(want)


def test_dedupe_is_idempotent(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/knowledge_docs.parquet")
    once = retrieval.deduplicate(docs)
    twice = retrieval.deduplicate(once)
    assert sorted(r.doc_id for r in once.collect()) == sorted(r.doc_id for r in twice.collect())


def test_upsert_twice_equals_once(spark, sf01):
    target = spark.read.parquet(f"{sf01}/knowledge_docs.parquet")
    new = retrieval.catalog_documents(spark.read.parquet(f"{sf01}/product_catalog.parquet"))
    once = retrieval.upsert(target, new)
    twice = retrieval.upsert(once, new)
    a = sorted(r.doc_id for r in once.collect())
    assert a == sorted(r.doc_id for r in twice.collect()) and len(a) == len(set(a))
