"""Byte-level BPE with recursive DuckDB queries inside Spark tasks.

A text is split into words by the vocabulary's pattern.  New words of a task
become rows of (word, position, token), at first one a byte.  A recursive query
joins neighbouring tokens with the merge table and contracts the pair of least
rank in every word, leftmost first, until no pair is left.  Decoding joins the
tokens with the vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from storecast.llm.common import text_slices
from storecast.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are cut into words before merging."""

KNOWN_WORDS = 400_000
"""Words whose tokens a Python worker remembers; others are encoded again in the next slice of text."""

# New words are merged together for a large slice, as each query repeats some fixed work.
_SLICE_BYTES = 1 << 23
_BYTES_A_QUERY = 1 << 20
_TOKENS_A_QUERY = 1 << 19

# merges.rank_once is twice the merged token, plus one if that token takes part in a merge of
# lower rank than its own.  Contracting such a pair can change which pair is next, so only the
# leftmost one is taken; of other pairs all are, and in a run of overlapping ones every second.
# place holds word and position, so that one order serves all words.
_ENCODE = """
WITH RECURSIVE tokens(place, token) USING KEY (place) AS (
    SELECT word::BIGINT << 32 | pos, token FROM pieces
    UNION ALL
    (WITH live AS (
        SELECT place, place >> 32 AS word, token, row_number() OVER ordered AS n,
               CASE WHEN lead(place) OVER ordered >> 32 = place >> 32
                    THEN token::BIGINT << 32 | lead(token) OVER ordered END AS pair
        FROM tokens WHERE token IS NOT NULL WINDOW ordered AS (ORDER BY place)
    ), ranked AS MATERIALIZED (
        SELECT place, word, token, n, rank_once FROM live LEFT JOIN merges USING (pair)
    ), least AS (
        SELECT word, min(n) AS start, min(rank_once::BIGINT << 32 | n) AS first
        FROM ranked GROUP BY word HAVING first IS NOT NULL
    ), chosen AS (
        SELECT place, token, n, rank_once, start, first >> 32 AS best, first & 4294967295 AS leftmost
        FROM ranked JOIN least USING (word)
    ), runs AS (
        SELECT *, n - greatest(start, 1 + coalesce(max(CASE WHEN rank_once IS DISTINCT FROM best THEN n END)
            OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS run
        FROM chosen
    )
    SELECT place, CASE
        WHEN rank_once = best AND CASE WHEN best % 2 = 1 THEN n = leftmost ELSE run % 2 = 0 END THEN best // 2
        WHEN CASE WHEN best % 2 = 1 THEN n - 1 = leftmost ELSE run % 2 = 1 END THEN NULL
        ELSE token END::INTEGER
    FROM runs)
)
SELECT (place >> 32)::INTEGER AS word, token FROM tokens WHERE token IS NOT NULL ORDER BY place
"""

_DECODE = """
SELECT text, string_agg(characters, '' ORDER BY pos) AS characters
FROM ids JOIN vocabulary USING (token) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known = _Numbers()
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        merges = np.array([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                           for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks],
                          np.int32).reshape(-1, 3)
        first_use = np.full(max(ranks.values()) + 1, np.iinfo(np.int32).max)
        for side in (0, 1):
            np.minimum.at(first_use, merges[:, side], merges[:, 2])
        once = first_use[merges[:, 2]] < merges[:, 2]
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._table("merges", pair=merges[:, 0].astype(np.int64) << 32 | merges[:, 1], rank_once=merges[:, 2] * 2 + once)
        # One character a byte, so that the database can join them as strings.
        self._table("vocabulary", token=np.fromiter(ranks.values(), np.int32),
                    characters=[token.decode("latin-1") for token in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and all their ids."""
        raw = [word.encode() for word in words]
        # A word that is a token as a whole stays one, whatever its merges would give.
        whole = np.array([self.ranks.get(word, -1) for word in raw])
        sizes = np.array([len(word) for word in raw])
        word = np.repeat(np.arange(len(raw), dtype=np.int32), sizes)
        pos = np.arange(len(word)) - (np.cumsum(sizes) - sizes)[word]
        token = np.where(whole[word] < 0, self.bytes[np.frombuffer(b"".join(raw), np.uint8)], whole[word])
        live = (whole[word] < 0) | (pos == 0)
        self._table("pieces", word=word[live], pos=pos[live].astype(np.int32), token=token[live].astype(np.int32))
        found = self.db.sql(_ENCODE).to_arrow_table()
        return np.bincount(found["word"].to_numpy(), minlength=len(raw)), found["token"].to_numpy()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, laid end to end, and the n + 1 offsets between them."""
        before = len(self.known)
        split = [np.fromiter(map(self.known.__getitem__, self.split(text)), np.int64) for text in texts]
        new = list(itertools.islice(self.known, before, None))
        sizes, ids, at = [np.diff(self.starts)], [self.ids], 0
        ends = np.cumsum([len(word) for word in new])
        while at < len(new):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _BYTES_A_QUERY, "right")))
            counts, tokens = self._merged(new[at:stop])
            sizes.append(counts)
            ids.append(tokens)
            at = stop
        starts, ids = _offsets(np.concatenate(sizes)), np.concatenate(ids)
        if len(self.known) <= KNOWN_WORDS:
            self.starts, self.ids = starts, ids
        else:
            for _ in new:
                self.known.popitem()
        number = np.concatenate([np.empty(0, np.int64), *split])
        length = starts[number + 1] - starts[number]
        ends = _offsets(length)
        place = np.repeat(starts[number] - ends[:-1], length) + np.arange(ends[-1])
        return ends[_offsets(np.array([len(text) for text in split], np.int64))], ids[place]

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """The bytes behind each text's ids."""
        out, at = [b""] * (len(offsets) - 1), 0
        while at < len(out):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _TOKENS_A_QUERY, "right")) - 1)
            text = np.repeat(np.arange(at, stop, dtype=np.int32), np.diff(offsets[at:stop + 1]))
            self._table("ids", text=text, pos=np.arange(len(text)), token=ids[offsets[at]:offsets[stop]])
            found = self.db.sql(_DECODE).to_arrow_table()
            for number, characters in zip(found["text"].to_pylist(), found["characters"].to_pylist()):
                out[number] = characters.encode("latin-1")
            at = stop
        return out


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


@functools.lru_cache(1)
def _tokenizer(path: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(path), pattern)


def _ranks_path(ranks: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], ranks)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None,
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col`` and ``ids`` of every whole text, without special tokens.

    Null and empty texts have no ids; repeated rows are encoded each; other
    columns are ignored.  ``ranks`` lies in ``tokenizer_dir``, or else in the
    folder that TOKENIZER_DIR names on every machine.
    """
    def run(batches):
        for batch in text_slices(batches, text_col, _SLICE_BYTES):
            texts = [text or "" for text in batch[text_col].to_pylist()]
            offsets, ids = _tokenizer(_ranks_path(ranks, tokenizer_dir), pattern).encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch[id_col], lists], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids",
               ranks: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None) -> DataFrame:
    """``id_col`` and ``bytes``, what each list of ids stands for; null and empty lists give no bytes.

    Bytes, as a list that was cut anywhere may end within a character.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part[ids_col]
                decoded = _tokenizer(_ranks_path(ranks, tokenizer_dir), SPLIT_PATTERN).decode(
                    _offsets(lists.value_lengths().fill_null(0).to_numpy()),
                    lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part[id_col], pa.array(decoded, pa.binary())], [id_col, "bytes"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, bytes binary")


def tokenized_documents(spark: SparkSession, tables_dir: str, ranks: str = "byte_bpe_50k.tiktoken",
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    Encodes and decodes a slice of texts at a time, so that no ids leave the task.
    """
    def run(batches):
        for batch in text_slices(batches, "text", _SLICE_BYTES):
            bpe = _tokenizer(_ranks_path(ranks, tokenizer_dir), SPLIT_PATTERN)
            offsets, ids = bpe.encode([text or "" for text in batch["text"].to_pylist()])
            names = [" ".join(map(str, ids[a:b].tolist())).encode() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), _digests(names), _digests(bpe.decode(offsets, ids))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (read_table(spark, tables_dir, "documents").select("doc_id", "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def _digests(values: list[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(value).hexdigest() for value in values], pa.string())
