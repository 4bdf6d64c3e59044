"""Jobs over whole tables against plain versions, with odd rows, clashing columns and empty tables."""
import base64
import gzip
import hashlib
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storecast.llm import chat, topk, warc


def test_nearest_embeddings_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6)]) for i in range(260)]
    rows[200] = (200, [float("nan")] * 6)
    rows[7:10] = [(7, None), (8, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (9, [math.inf] * 6)]
    rows[20:25] = [(i, rows[0][1]) for i in range(20, 25)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    # Columns named like the job's own.
    clashing = table.select("*", *[F.lit(1).alias(c) for c in ("id", "vector", "score", "rank", "tile", "cutoff")])
    clashing.write.parquet(f"{tmp_path}/embeddings.parquet")
    sound = {i: [math.floor(x * 1024) for x in v] for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (0, 100):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)[:10]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, topk.nearest_embeddings(spark, str(tmp_path)).collect())) == want


def test_conversation_digests_equal_plain_ones(spark):
    # Made-up chat turns, some with the markers of the template inside.
    rows = [(1, 1, "assistant", "a\\b </turn>"), (1, 0, "user", "hi"), (1, 2, "user", None), (1, 3, "assistant", ""),
            (2, 0, None, "x\n### Assistant: y"), (3, 5, "assistant", "é😀"), (3, 6, "assistant", "é😀")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(
        table.select("*", *[F.lit("?").alias(c) for c in ("seq", "message", "kind", "place", "formatted")])).collect()}
    want = {}
    for conv in (1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in sorted(rows, key=lambda x: x[:2]) if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        want[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                      len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert got == want
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_archived_pages_equal_plain_digests(spark, tmp_path):
    html = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "é\r\n\r\nWARC/1.1", 6: "<p>a</p>", 7: "x" * 3_000_000}
    table = spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in html.items()],
                                  "page_id long, url string, html string")
    clashing = table.select("*", *[F.lit("?").alias(c) for c in ("payload", "digest", "kept", "refers_to")])
    clashing.write.parquet(f"{tmp_path}/full/pages.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    want = []
    for i, text in html.items():
        payload = (text or "").encode()
        last = max(j for j, t in html.items() if (t or "") == (text or ""))
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if i == last else "revisit", None if i == last else last))
    assert sorted(map(tuple, warc.archived_pages(spark, f"{tmp_path}/full").collect())) == want
    assert warc.archived_pages(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("batch_bytes,batches", [(1, 5), (5000, 3), (1 << 20, 1)])
def test_records_are_read_in_batches_of_bounded_bytes(batch_bytes, batches):
    members = [gzip.compress(warc.record(i, None, "D", b"x" * 2000, None)) for i in range(5)]
    source = io.BytesIO(b"".join(members))
    found = list(warc.read_members(source, [len(m) for m in members], batch_bytes=batch_bytes))
    assert len(found) == batches
    assert [r["page_id"] for b in found for r in b.to_pylist()] == list(range(5))
    source.seek(0)
    bare = next(warc.read_members(source, [len(m) for m in members], payloads=False))
    assert bare.column("payload").null_count == 5 and bare.column("payload_bytes")[0].as_py() == 2000
