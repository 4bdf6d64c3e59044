"""Sharding, packing, mixing, chat, WARC and vector operators on small rows made up for the tests."""
import gzip
import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storecast.llm import warc
from storecast.llm.chat import format_conversations, read_turn, render_turn
from storecast.llm.embedding_dedup import _ranges, linked_vectors, near_duplicate_vectors
from storecast.llm.mixing import leaf_budgets, mix, share_budget
from storecast.llm import packing
from storecast.llm.packing import pack_documents, plan_best_fit
from storecast.llm.sharding import shard_by_size
from storecast.llm.topk import top_inner_products
from storecast.session import workspace


def test_shards_are_even_and_gapless(spark):
    rows = [(i, i % 50 if i % 3 else 7, 1 + i % 90, 0) for i in range(3000)] + [(None, None, 5, 0)] * 2
    records = spark.createDataFrame(rows, "id long, grp long, size long, shard int")
    got = shard_by_size(records, "grp", "id", "size", 4).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.1 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert shard_by_size(records.limit(0), "grp", "id", "size", 4).count() == 0


def test_groups_stay_whole_in_even_shards(spark):
    # Group 7 holds a tenth of all bytes and fits a shard; group 8 holds two fifths and can't.
    rows = [(i, 7 if i % 10 == 0 else 8 if i % 10 < 5 else 100 + i % 900, 10) for i in range(9000)]
    records = spark.createDataFrame(rows, "id long, grp long, size long")
    got = shard_by_size(records, "grp", "id", "size", 4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.mean()
    spread = got.groupby("grp")["shard"].nunique()
    assert spread.drop(8).max() == 1 and spread[8] > 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def _best_fit(lengths, capacity):
    """Best-fit decreasing, one piece at a time."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=free.__getitem__)] -= n
        else:
            free.append(capacity - n)
    return sorted(free)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_is_best_fit_decreasing(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    used, placed = {}, {n: 0 for n in counts}
    for n, first, number, each, sequence, offset in plan_best_fit(counts, 20):
        placed[n] += number
        for i in range(number):
            start = offset + i % each * n
            used.setdefault(sequence + i // each, set()).update(range(start, start + n))
    assert placed == counts and sum(map(len, used.values())) == sum(lengths)
    assert sorted(20 - len(u) for u in used.values()) == _best_fit(lengths, 20)


def test_packed_tokens_equal_the_tokenizer_s(spark):
    texts = ["It's a test, isn't it?", None, "", "ÉTÉ\u00a0Straße 12345", "word " * 50, "a <|endoftext|> b", "x\ty\nz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack_documents(docs, capacity=16, keep_ids=True).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = got[got.doc_id == i]
        ids = np.concatenate(own.ids.tolist()).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (own.length[:-1] == 16).all() and own.start.tolist() == list(range(0, len(ids), 16))
        assert own.ids_crc32.iloc[0] == zlib.crc32(np.array(ids[:16], "<u4").tobytes())
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert g.offset.tolist() == [0, *g.length.cumsum()[:-1]] and g.length.sum() <= 16


def test_shortages_go_to_siblings_first():
    assert share_budget(90, [1, 1, 1], [10, 100, 100]) == [10, 40, 40]
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert leaf_budgets(100, supply, {}) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert leaf_budgets(180, supply, {}) == {("a", "x"): 10, ("a", "y"): 80, ("b", "z"): 90}


def test_mix_meets_the_weights(spark):
    rows = [(i, "hot" if i % 4 else "rare", 10 if i % 9 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "id long, source string, tokens long")
    weights = {("hot",): 1.0, ("rare",): 1.0}
    got = mix(docs, ["source"], "id", "tokens", weights, share=0.6, epochs=2).toPandas()
    total = sum(t or 0 for _, _, t in rows)
    sums = got.groupby("source").tokens.sum()
    assert abs(sums - 0.3 * total).max() <= 10
    assert not got.duplicated(["id", "epoch"]).any() and got[got.source == "rare"].epoch.max() == 1
    assert mix(docs.limit(0), ["source"], "id", "tokens", weights, share=0.6).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text("\\#/<turn>: a\n"), st.text("\\#/<turn>: a\n"))
def test_turns_read_back(role, text):
    formatted, start, end = render_turn(role, text)
    assert read_turn(formatted) == (role, text)


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer is regenerated, and a question is edited afterwards.
    log = [(1, "q", "message", "user", "helo"), (2, "a", "delta", "assistant", "bad"),
           (3, "a", "regenerate", None, None), (4, "a", "delta", None, "good "), (5, "a", "delta", None, "one"),
           (6, "q", "edit", None, "hello"), (7, None, "message", "user", "bye"), (7, None, "message", "user", "bye")]
    events = spark.createDataFrame([(1, *e) for e in reversed(log)] + [(2, 0, None, "message", None, None)],
                                   "conv_id long, seq long, message string, kind string, role string, text string")
    rows = sorted(format_conversations(events).collect())
    assert [(r["conv_id"], r["turn"], *read_turn(r["formatted"])) for r in rows] == [
        (1, 0, "user", "hello"), (1, 1, "assistant", "good one"), (1, 2, "user", "bye"), (1, 3, "user", "bye"),
        (2, 0, "", "")]
    assert [r["formatted"][r["loss_from"]:r["loss_to"]] for r in rows if r["loss_from"] is not None] == ["good one"]


def test_normaliser_writes_members_that_stand_alone():
    records = [warc.record(1, "http://a/é\r\n", "D1", b"x" * 5000, None), warc.record(2, None, "D1", b"x" * 5000, 3)]
    target = io.BytesIO()
    places = list(warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target))
    for place, data in zip(places, records):
        member = target.getvalue()[place["offset"]:place["offset"] + place["length"]]
        assert zlib.decompress(member, 31) == data
    assert [p["type"] for p in places] == ["response", "revisit"] and warc.parse(records[1])["refers_to"] == 3
    with pytest.raises(ValueError):
        list(warc.normalise(io.BytesIO(gzip.compress(records[0][:3000])), io.BytesIO()))


def test_archives_read_back(spark):
    html = [(1, "u", "<p>é"), (2, "u", "<p>é"), (3, None, None), (4, "v", ""), (5, "w", "other"), (5, "w", "other")]
    pages = spark.createDataFrame(html, "page_id long, url string, html string")
    folder = workspace(spark, "test-warc", fresh=True)
    archives = warc.normalise_archives(warc.write_archives(pages, f"{folder}/a"), f"{folder}/b")
    rows = warc.read_archives(archives, folder, records_per_task=2).collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"] or 0, r["payload_bytes"]) for r in rows) == [
        (1, "revisit", 2, 5), (2, "response", 0, 5), (3, "revisit", 4, 0), (4, "response", 0, 0),
        (5, "response", 0, 5), (5, "response", 0, 5)]
    assert {bytes(r["payload"]).decode() for r in rows if r["payload"] is not None} == {"<p>é", "", "other"}


def _vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = [(centres[i % 12] + rng.normal(size=24) * 0.22).astype("f4").tolist() for i in range(400)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    return vectors + [vectors[3]] * 30 + odd + [[1.0, 2.0]]


def test_vector_links_equal_all_pairs(spark):
    vectors = _vectors()
    n = len(vectors)
    unit = np.zeros((n, 24))
    for i, v in enumerate(vectors):
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            unit[i, :len(v)] = np.array(v) / np.linalg.norm(v)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = np.arange(n)
    for _ in range(n):
        root = np.minimum(root, np.where(near, root, n).min(axis=1))
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table, "vec_id", "embedding").collect()}
    assert got == {i: (int(near[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(n)}
    assert near[:400, :400].any()
    assert near_duplicate_vectors(table.limit(0), "vec_id", "embedding").count() == 0


def test_vectors_of_many_ranges_meet_once(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(60, 8)), 5, axis=0) + rng.normal(size=(300, 8)) * 0.15
    vectors[:100, 0] = 0.0
    vectors = vectors.astype("f4")
    table = spark.createDataFrame([(i, 1 + i % 3, v.tolist()) for i, v in enumerate(vectors)],
                                  "node long, copies long, vector array<float>")
    unit = vectors / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = near @ (1 + np.arange(300) % 3)
    rows = linked_vectors(table, range_rows=20).groupBy("node").sum("links").collect()
    assert dict(map(tuple, rows)) == {i: int(n) for i, n in enumerate(want) if n}
    # A vector is sent to one task a range at most, so ten ranges for 600,000 vectors.
    assert _ranges(600_000, 1 << 16, 12) == 10


@pytest.mark.parametrize("scale", [1, 10**8])
def test_top_products_equal_brute_force(spark, scale):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-5, 6, (300, 8)) * scale
    vectors[50:90] = vectors[0]
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<long>")
    got = top_inner_products(table, table.filter("id % 50 = 0"), k=5, tile_rows=64, query_rows=4).collect()
    want = []
    for q in range(0, 300, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want += [(q, r + 1, int(i), int(score[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    few = table.filter("id < 3")
    assert top_inner_products(few, few, k=5).count() == 6


def test_encoder_keeps_frequent_words_when_it_forgets_rare_ones(monkeypatch):
    monkeypatch.setattr(packing, "_WORDS_KEPT", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    # Words made up for the test: three that come in every text, and thirty that never come again.
    texts = [" ".join(["steady", "Lamp,", "été", *(f"rare{i}x{j}" for j in range(30))]) for i in range(8)]
    for text in texts:
        ids, counts = encoder.encode(pa.array([text, None]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert counts.tolist() == [len(ids), 0]
    assert len(encoder.number) < 80
    learned = []
    monkeypatch.setattr(encoder, "_learn", learned.extend)
    encoder.encode(pa.array(["steady Lamp, été"]))
    assert learned == []
    assert set(encoder.number) == {"steady", "Lamp,", "été", ""}
