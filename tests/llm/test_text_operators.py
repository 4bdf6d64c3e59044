"""Text operators against brute force on small rows made up for the tests."""
import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storecast.llm import suffix_dedup
from storecast.llm.common import whole_groups
from storecast.llm.language import fit_ftrl, fit_temperature, identify, train_language_model
from storecast.llm.simhash import BKForest, fingerprint, near_duplicates
from storecast.llm.suffix_array import Text, suffix_array
from storecast.llm.suffix_dedup import remove_repeats, repeated_spans

DOCS = "doc_id long, text string, component_id string, kept string, _n int"


def _words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    shared, other = _words(1, 60), _words(2, 40)
    texts = [_words(3, 80), shared, None, "", "   ", "one two", shared, f"{_words(4, 30)} {shared} {other}",
             other + "é" + other, "aaaa " * 100, other.replace(" ", " É", 1), _words(3, 80) + " end", _words(5, 9000)]
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), dict(enumerate(texts))


def _removed(texts, length):
    """Which bytes a string of ``length`` bytes seen earlier covers."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        cut = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                cut[p:p + length] = True
            seen.add(data[p:p + length])
        out[i] = data, cut
    return out


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=20).map(lambda b: bytes(97 + x % 3 for x in b)), min_size=1, max_size=6))
def test_suffix_array_is_sorted(strings):
    text = Text(np.frombuffer(b"".join(strings), np.uint8), np.cumsum([len(s) for s in strings]))
    order, data = suffix_array(text), text.symbols.tobytes()
    found = [data[p:data.index(0, p)] for p in order]
    assert sorted(order.tolist()) == list(range(len(data))) and found == sorted(found)


def test_repeats_removed_as_by_brute_force(odd_docs):
    docs, texts = odd_docs
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, (data, cut) in _removed(texts, 100).items():
        kept = bytes(np.frombuffer(data, np.uint8)[~cut])
        stretches = int((np.diff(np.concatenate([[0], cut.astype(int)])) == 1).sum())
        assert (got[i]["n_bytes"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(data), stretches, kept), i


def test_overfull_shards_are_cut_again(spark):
    line = _words(7, 12)[:70]
    texts = {i: f"{_words(100 + i, 6)} {line} {_words(100 + i // 2, 8)}" for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc long, text string")
    covered = {i: np.zeros(len(t.encode()), bool) for i, t in texts.items()}
    for r in repeated_spans(docs, shard_runs=3).collect():
        covered[r["doc"]][r["begin"]:r["end"]] = True
    for i, (_, cut) in _removed(texts, 100).items():
        assert (covered[i] == cut).all()
    assert any(c.any() for c in covered.values())


def test_long_texts_are_hashed_in_parts(monkeypatch):
    data = np.frombuffer((_words(3, 300) + " end").encode(), np.uint8)
    bounds = np.array([0, 400, 401, len(data)])
    whole = suffix_dedup.anchored_runs(data, bounds, 100)
    monkeypatch.setattr(suffix_dedup, "_SLICE_BYTES", 150)
    parts = suffix_dedup.anchored_runs(data, bounds, 100)
    assert len(parts[0]) > len(whole[0])

    def anchors(runs):
        return {at + i: anchor for anchor, _, at, n in zip(*(x.tolist() for x in runs)) for i in range(n)}
    assert anchors(parts) == anchors(whole)
    assert len(anchors(whole)) == parts[3].sum() == sum(max(n - 99, 0) for n in np.diff(bounds))


def test_suffix_arrays_hold_few_runs_at_once():
    anchors = np.repeat(np.arange(20_000), 3)
    batches = [pa.RecordBatch.from_arrays([pa.array(anchors)], ["anchor"])]
    rows = suffix_dedup._ARRAY_RUNS
    sizes = [len(t) for t in whole_groups(suffix_dedup._slices(batches, rows), "anchor", rows)]
    assert sum(sizes) == len(anchors) and max(sizes) <= 2 * rows


def test_removed_text_stays_readable(spark):
    text = "é" * 80
    docs = spark.createDataFrame([(1, text), (2, "x" + text + "ü")], "doc_id long, text string")
    rows = remove_repeats(docs, as_text=True, carry=("text",)).orderBy("doc_id").collect()
    # The last string seen before ends inside ü, whose first byte is that of é.
    assert rows[1]["kept"] == "x" and rows[1]["text"] == "x" + text + "ü"


def test_fingerprint_bits():
    text = "The  quick\tBrown É fox\njumps over"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("T", "t").replace("B", "b"))
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == want
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("Just two") == xxh64_intdigest(b"just two", 42)


def test_bk_forest_finds_all_pairs():
    rng = np.random.default_rng(0)
    value = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64))
    shard = rng.integers(0, 3, len(value))
    found = {(int(a), int(b)) for x, y in BKForest(shard, value).within(shard, value, 2) for a, b in zip(x, y)}
    near = (np.bitwise_count(value[:, None] ^ value) <= 2) & (shard[:, None] == shard)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


@pytest.mark.parametrize("tile_rows", [4096, 3])
def test_near_duplicate_groups(spark, odd_docs, tile_rows):
    docs, texts = odd_docs
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, tile_rows=tile_rows).collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    want = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    want[a] = want[b] = min(want[a], want[b])
    assert got == want and got[6] == 1 and got[4] == 2


def test_a_language_of_copies_is_learnt(spark):
    copies = spark.range(5000).select(F.lit("zzz yyy zzyy").alias("text"), F.lit("a").alias("lang"))
    others = spark.createDataFrame([(_words(i, 20).replace("z", "").replace("y", ""), "b") for i in range(40)],
                                   "text string, lang string")
    model = train_language_model(copies.unionByName(others), rows_per_language=30)
    assert model.predict(pa.array(["zzz yyy zzyy", "bond cart bed"]))[0] == ["a", "b"]


def test_languages_on_held_out_rows(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ijklm"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join("".join(rng.choice(list(letters[k]), 5)) for _ in range(12)), k)
            for i, k in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 120"))
    got = identify(docs.filter("doc_id >= 120").withColumnRenamed("lang", "score"), model).collect()
    assert np.mean([r["lang_pred"] == rows[r["doc_id"]][2] for r in got]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 -- 9",)], "text string")
    assert {(r["lang_pred"], r["score"]) for r in identify(odd, model).collect()} == {("und", 0.0)}


def test_regression_is_sparse_and_calibrated():
    rng = np.random.default_rng(1)
    rows = [(y, np.array([y, 2 + rng.integers(0, 50)]), np.array([1.0, 0.02])) for y in rng.integers(0, 2, 300)]
    weights = fit_ftrl(rows, 2, 60, l1=0.5)
    assert weights[0, 0] > 0 > weights[1, 0] and (weights[2:] == 0).mean() > 0.9
    labels = rng.integers(0, 2, 2000)
    sure = np.where((labels ^ (rng.random(2000) < 0.2))[:, None] == [0, 1], 8.0, 0.0)
    assert fit_temperature(sure, labels) == pytest.approx(8 / np.log(4), rel=0.1)


@pytest.mark.parametrize("job", [remove_repeats, near_duplicates])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], DOCS)).collect() == []
