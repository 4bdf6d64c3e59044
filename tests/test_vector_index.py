"""The saved vector index: recall, growth without a rebuild, and reuse."""
import os

import numpy as np
import pyarrow as pa
import pytest
from storecast.plans import retrieval


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recall_of_first_and_later_documents(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    exact = {(r.query_id, r.doc_id): r.score for r in retrieval.cosine_hits(spark, tables).collect()}
    rows = retrieval.growing_index_hits(spark, tables).collect()
    got = {(r.query_id, r.doc_id): r.score for r in rows}
    assert len(got) == len(rows) > 0
    last = {}
    for (query, _), score in exact.items():
        last[query] = min(last.get(query, 2.0), score)
    for late in (False, True):
        pairs = [p for p in exact if p[1][-1:].isdigit() != late]
        # A document tied with the last place may stand in for another.
        found = [p in got or any(abs(exact[p] - s) < 1e-12 and q == p[0] for (q, _), s in got.items()
                                 if exact[p] == last[p[0]]) for p in pairs]
        assert np.mean(found) >= 0.9
    assert max(abs(score - exact[p]) for p, score in got.items() if p in exact) < 1e-12
