"""Byte-level BPE against the tiktoken library, on texts made up for the tests."""
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm import byte_bpe
from storecast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ByteBpe(ranks), library


def _check(pair, texts):
    own, library = pair
    offsets, ids = own.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode_ordinary(t) for t in texts]
    assert own.decode(offsets, ids) == [t.encode() for t in texts]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text() | st.text("abe 's\n日é1="), max_size=4))
def test_ids_equal_the_library_s(pair, texts):
    _check(pair, texts)


def test_long_runs_and_words_equal_the_library_s(pair, monkeypatch):
    rng = random.Random(5)
    texts = ["a" * 3001, "ab" * 999, "=" * 777 + " " * 500, "\x00\x01" * 9, "", "it's  \n\n x <|endoftext|>",
             "".join(rng.choices("etaoinshr", k=2000)), "".join(rng.choices("日本語中文字", k=300))]
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", len(pair[0].known) + 3)
    monkeypatch.setattr(byte_bpe, "_BYTES_A_QUERY", 1000)
    _check(pair, texts)
    _check(pair, texts[::-1] + texts)


def test_every_token_encodes_as_the_library_does(pair):
    texts = []
    for token in pair[0].ranks:
        try:
            texts.append(token.decode())
        except UnicodeDecodeError:
            pass
    _check(pair, texts)


def test_tables_of_texts_go_there_and_back(spark):
    texts = ["Größe 12", None, "", "same", "same", "x " * 70_000]
    docs = spark.createDataFrame([(str(i), t, 1, b"") for i, t in enumerate(texts)],
                                 "name string, body string, ids int, bytes binary")
    ids = encode_texts(docs, "name", "body")
    assert {r["name"]: len(r["ids"]) for r in ids.collect()}["5"] == 70_001
    back = {r["name"]: bytes(r["bytes"]).decode() for r in decode_ids(ids, "name").collect()}
    assert back == {str(i): t or "" for i, t in enumerate(texts)}
    assert decode_ids(encode_texts(docs.limit(0), "name", "body"), "name").count() == 0
    cut = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [bytes(r["bytes"]) for r in decode_ids(cut).collect()] == [b"", b""]
