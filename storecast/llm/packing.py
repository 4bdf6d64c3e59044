"""Packing tokenised documents into fixed-length sequences by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on the
histogram of lengths: never more entries than a sequence has tokens, however
many documents there are.  The plan is exactly best-fit decreasing; a segment
tree over remaining capacities finds the tightest open sequence.  Spark counts
the lengths, numbers the pieces and places them by the plan.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storecast.llm.common import stored, text_slices
from storecast.operators.series import POS, number_rows
from storecast.sources.tables import read_table

_WORDS_KEPT = 1 << 18
_WORDS_AT_ONCE = 64


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that never join characters across white space.  Words seen
    before are remembered, up to a bound; then only those that keep coming back
    stay, as most different words of a text are rare.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.number: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.uses = np.zeros(1 << 16, np.int32)

    def _forget_rare(self) -> None:
        """Keep words that were met more than once, at most half the bound, the most used first."""
        known = len(self.number)
        uses = self.uses[:known]
        least = max(2, int(np.partition(uses, known - _WORDS_KEPT // 2)[known - _WORDS_KEPT // 2]) + 1)
        kept = uses >= least
        length = np.diff(self.ends[:known + 1])
        ids = self.ids[:self.ends[known]][np.repeat(kept, length)]
        self.number = {word: i for i, word in enumerate(compress(self.number, kept.tolist()))}
        self.ids = np.concatenate([ids, np.empty(1 << 16, np.int32)])
        self.ends = np.concatenate([[0], np.cumsum(length[kept]), np.zeros(1 << 16, np.int64)])
        # Earlier uses count half, so that words of other texts can take their place.
        self.uses = np.concatenate([uses[kept] // 2, np.zeros(1 << 16, np.int32)])

    def _learn(self, words: list[str]) -> None:
        used, known = int(self.ends[len(self.number)]), len(self.number)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            some = words[start:start + _WORDS_AT_ONCE]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(encoded))[::2]
            # Each word owns the tokens that begin before the next word does.
            nexts = np.cumsum([len(w) + 1 for w in some])
            ends = used + np.searchsorted(begins, nexts)
            used += len(begins)
            while used > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            while known + len(some) >= len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
                self.uses = np.concatenate([self.uses, np.zeros_like(self.uses)])
            self.ids[used - len(begins):used] = encoded.ids
            self.ends[known + 1:known + 1 + len(some)] = ends
            known += len(some)
        self.number.update(zip(words, range(len(self.number), known)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, laid end to end, and how many each text has (null: none)."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.number) > _WORDS_KEPT:
            self._forget_rare()
        self._learn([w for w in distinct if w not in self.number])
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        self.uses[number] += 1
        number = number[words.indices.to_numpy()] if len(distinct) else number
        start, length = self.ends[number], self.ends[number + 1] - self.ends[number]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - before[:-1], length) + np.arange(before[-1])]
        bounds = before[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        return ids, np.diff(bounds)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, end_id: int,
                 tokenizer: str, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``, and ``ids`` if kept, of every document.

    A document's tokens end with ``end_id``; only those above ``capacity``
    are cut, every ``capacity`` tokens.  The tokenizer file is looked up where
    the task runs, in ``tokenizer_dir`` or the folder TOKENIZER_DIR names.
    """
    def run(batches):
        encoder = _encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch in text_slices(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            counts = counts + 1
            ends = np.cumsum(counts)
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(counts[row] - start, capacity)
            at = (ends - counts)[row] + start
            crc = [zlib.crc32(ids[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
            columns = [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                       pa.array(length), pa.array(crc, pa.int64())]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(at, ends[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema))


class _OpenCapacities:
    """Which remaining capacities have an open sequence: a segment tree of flags."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.width)

    def mark(self, capacity: int, has: bool) -> None:
        node = self.width + capacity
        self.any[node] = has
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest marked capacity of at least ``length``."""
        node = self.width + length
        while not self.any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.any[2 * node])
        return node - self.width


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram ``length -> count``.

    Returns runs ``(length, first, number, per_sequence, sequence, offset)``:
    pieces ``first .. first + number - 1`` of that length go ``per_sequence``
    to a sequence, from ``sequence`` on, each starting at ``offset``.
    Sequences with equal room are kept as ranges, so the work depends on the
    number of different lengths, not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    tree = _OpenCapacities(capacity)
    runs, opened = [], 0

    def put(free: int, first: int, number: int) -> None:
        if free and number:
            room.setdefault(free, []).append((first, number))
            tree.mark(free, True)

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            free = tree.tightest(length)
            if free is None:
                free, number = capacity, -(-left // (capacity // length))
                sequence, opened = opened, opened + number
            else:
                sequence, number = room[free].pop()
                if not room[free]:
                    tree.mark(free, False)
            # A sequence just used stays the tightest one while another piece fits.
            each = free // length
            whole = min(number, left // each)
            if whole:
                runs.append((length, first, whole * each, each, sequence, capacity - free))
                put(free - each * length, sequence, whole)
            first, left, used = first + whole * each, left - whole * each, whole
            if left and used < number:
                runs.append((length, first, left, left, sequence + used, capacity - free))
                put(free - left * length, sequence + used, 1)
                used, left = used + 1, 0
            put(free, sequence + used, number - used)
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``id``, ``piece``, ``length`` from 1 to ``capacity``)."""
    spark = pieces.sparkSession
    counts = {int(r[0]): r[1] for r in pieces.groupBy("length").count().collect()}
    starts, total = {}, 0
    for length in sorted(counts):
        starts[length], total = total, total + counts[length]
    runs = [(starts[n] + first, starts[n] + first + number, n, each, sequence, offset)
            for n, first, number, each, sequence, offset in plan_best_fit(counts, capacity)]
    # A few runs per length, so no more than a small multiple of the capacity.
    plan = spark.createDataFrame(runs, "_from long, _to long, length long, _each long, _sequence long, _offset long")
    at = F.col(POS) - F.col("_from")
    return (number_rows(pieces, ["length", "id", "piece"]).join(F.broadcast(plan), "length")
            .filter((F.col(POS) >= F.col("_from")) & (F.col(POS) < F.col("_to")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_each")))
            .withColumn("offset", F.col("_offset") + at % F.col("_each") * F.col("length"))
            .drop(POS, "_from", "_to", "_each", "_sequence", "_offset"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096,
                   end_id: int = 1, tokenizer: str = "word_bpe_49k.json",
                   tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    One row per piece: ``id_col``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` (and ``ids`` if kept).  A null
    or empty text is its end token alone; repeated rows are packed each; an
    empty table gives an empty result; other columns are ignored.
    """
    pieces = token_pieces(docs, id_col, text_col, capacity, end_id, tokenizer, tokenizer_dir, keep_ids)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    packed = pack(pieces.drop("ids"), capacity)
    if keep_ids:
        # Only places are sorted; the ids come to them in one exchange.
        packed = packed.join(pieces.select("_row", "ids"), "_row")
    return (packed.withColumnRenamed("id", id_col)
            .select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
