"""Removing byte strings that occur earlier in the corpus, with suffix arrays.

Equal strings have to meet in one suffix array, so every text is cut into runs
of windows that share an anchor, a short substring picked by its hash: equal
windows pick equal anchors.  Runs are sharded by anchor.  Whole runs that
repeat an earlier one are settled by comparing hashes, which takes care of
copies in any number; the first of each different run with a common anchor goes
into its shard's suffix array, where neighbours that share a long enough prefix
are repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storecast.llm.common import stored, text_bytes, text_slices, whole_groups
from storecast.llm.suffix_array import Text, suffix_array
from storecast.sources.tables import read_table

_GRAM = 32
_SHARD_RUNS = 8192
# Runs put into one suffix array, but for a larger group of one anchor.  A run spans less than
# two windows, so this bounds its bytes, of which each takes about 70 while they are sorted.
_ARRAY_RUNS = 2048
# Text hashed at once; longer texts are taken in parts.
_SLICE_BYTES = 1 << 19
_LONGEST = 1 << 12
_RUN = "anchor long, content long, doc long, start long, windows long, known boolean"
_POSITION_BITS = 28
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64, as many as a slice of text needs."""
    def row(base: int) -> np.ndarray:
        out = np.full(_SLICE_BYTES + _LONGEST, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int, seed: int = 0,
                  gram: int = _GRAM) -> tuple[np.ndarray, ...]:
    """Cut the texts' windows of ``length`` bytes into runs that share an anchor.

    The anchor of a window is its ``gram``-byte substring of least hash, the
    leftmost if there are several, so equal windows have equal anchors wherever they
    stand.  Returns for each run: hash of the anchor, hash of all bytes under
    the run's windows, first window's position and number of windows.
    """
    n = len(data)
    if n < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    if length > _LONGEST:
        raise ValueError(f"strings of more than {_LONGEST} bytes can't be looked for")
    if n > _SLICE_BYTES + length - 1:
        # Parts overlap by a window less a byte, so each window lies in one of them.
        parts = []
        for at in range(0, n - length + 1, _SLICE_BYTES):
            part = data[at:at + _SLICE_BYTES + length - 1]
            inner = bounds[(bounds > at) & (bounds < at + len(part))] - at
            found = anchored_runs(part, np.concatenate([[0], inner, [len(part)]]), length, seed, gram)
            parts.append((found[0], found[1], found[2] + at, found[3]))
        return tuple(map(np.concatenate, zip(*parts)))
    power, inverse = _powers()
    upto = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(seed)[data] * power[:n], out=upto[1:])
    least = _mix((upto[gram:] - upto[:-gram]) * inverse[:n + 1 - gram])
    mask = np.uint64((1 << _POSITION_BITS) - 1)
    least = (least & ~mask) | np.arange(len(least), dtype=np.uint64)
    width, wanted = 1, length - gram + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    anchor = (least & mask).astype(np.int64)
    # Windows that cross from one text into the next belong to no run.
    for end in bounds[1:-1].tolist():
        anchor[max(end - length + 1, 0):end] = -1
    cuts = np.flatnonzero(np.diff(anchor)) + 1
    start = np.concatenate([[0], cuts])
    count = np.diff(np.concatenate([start, [len(anchor)]]))
    real = anchor[start] >= 0
    start, count = start[real], count[real]
    at, end = anchor[start], start + count + length - 1
    return (_mix((upto[at + gram] - upto[at]) * inverse[at]), _mix((upto[end] - upto[start]) * inverse[start]),
            start, count)


def _later_copies(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True for runs of which an earlier copy is among the given ones."""
    order = np.lexsort((start, doc, content, anchor))
    anchor, content, doc, start = anchor[order], content[order], doc[order], start[order]
    fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))[:len(order)]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    later = np.empty(len(order), bool)
    later[order] = ~fresh & ((doc != doc[first]) | (start != start[first]))
    return later


def _slices(batches, rows: int):
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all documents (``doc``, ``text``).

    Copies of a run seen before in the same slice of documents are ``known``
    to be repeats; they leave their anchor's shard, so that a line found
    everywhere doesn't fill one.
    """
    def run(batches):
        for batch in text_slices(batches, "text", _SLICE_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            anchor, content, start, windows = anchored_runs(data, bounds, length)
            row = np.searchsorted(bounds, start, side="right") - 1
            doc, start = batch.column("doc").to_numpy()[row], start - bounds[row]
            known = _later_copies(anchor, content, doc, start)
            anchor = np.where(known, _mix(content ^ (doc * 31 + start).astype(np.uint64)), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc), pa.array(start),
                 pa.array(windows), pa.array(known)], ["anchor", "content", "doc", "start", "windows", "known"])

    return docs.mapInArrow(run, _RUN)


def _finer_runs(segments: DataFrame, length: int, seed: int) -> DataFrame:
    """Cut ``segments`` of overfull shards again, by a second anchor beside the first."""
    def run(batches):
        for batch in text_slices(batches, "bytes", _SLICE_BYTES):
            data, bounds = text_bytes(batch.column("bytes").cast(pa.binary()))
            anchor, content, start, windows = anchored_runs(data, bounds, length, seed)
            row = np.searchsorted(bounds, start, side="right") - 1
            outer = batch.column("anchor").to_numpy()[row].view(np.uint64)
            anchor = _mix(anchor ^ (outer * np.uint64(_BASE)))
            raw = data.tobytes()
            parts = [raw[a:a + n + length - 1] for a, n in zip(start.tolist(), windows.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 batch.column("doc").take(pa.array(row)),
                 pa.array(batch.column("start").to_numpy()[row] + start - bounds[row]), pa.array(windows),
                 pa.array(np.zeros(len(row), bool)), pa.array(parts, pa.binary())],
                ["anchor", "content", "doc", "start", "windows", "known", "bytes"])

    return segments.mapInArrow(run, _RUN + ", bytes binary")


def _sift(runs: DataFrame) -> DataFrame:
    """Keep the runs that matter: ``repeat`` is true for copies of an earlier run.

    Otherwise the run is the first of its content and its anchor also occurs
    in a different run.  Runs are streamed in order, so it takes no memory to
    speak of, however often an anchor occurs.
    """
    columns = runs.columns

    def run(batches):
        last, told = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([last, table]).combine_chunks() if last else table
            anchor, content, doc, start = (table[c].to_numpy() for c in ("anchor", "content", "doc", "start"))
            other = np.append(True, anchor[1:] != anchor[:-1])
            fresh = other | np.append(True, content[1:] != content[:-1])
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(anchor)), 0))
            repeat = table["known"].to_numpy() | ~fresh & ((doc != doc[first]) | (start != start[first]))
            repeat[0] &= last is None
            firsts = np.flatnonzero(fresh)
            beside = ~other[firsts[1:]]
            shared = firsts[np.append(False, beside) | np.append(beside, False)]
            # The run carried over from the last batch is told only once.
            if told:
                shared = shared[shared > 0]
            told = bool(len(shared) and shared[-1] == firsts[-1]) or (told and firsts[-1] == 0)
            last = table.slice(int(firsts[-1]), 1)
            rows = np.concatenate([np.flatnonzero(repeat), shared])
            out = table.take(pa.array(rows)).append_column("repeat", pa.array(np.repeat(
                [True, False], [int(repeat.sum()), len(shared)])))
            yield from out.combine_chunks().to_batches()

    schema = _RUN + ", bytes binary" * ("bytes" in columns) + ", repeat boolean"
    return (runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "start")
            .mapInArrow(run, schema))


def _with_bytes(runs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Fetch the bytes under each run from its document."""
    wanted = runs.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))

    def run(batches):
        for batch in text_slices(batches, "text", _SLICE_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            runs = batch.column("runs")
            row = pc.list_parent_indices(runs).to_numpy()
            flat = runs.flatten()
            anchor, start, windows = (flat.field(i) for i in range(3))
            raw, at = data.tobytes(), bounds[row] + start.to_numpy()
            parts = [raw[a:a + n + length - 1] for a, n in zip(at.tolist(), windows.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [anchor, batch.column("doc").take(pa.array(row)), start, windows, pa.array(parts, pa.binary())],
                ["anchor", "doc", "start", "windows", "bytes"])

    return docs.join(wanted, "doc").select("doc", "text", "runs").mapInArrow(
        run, "anchor long, doc long, start long, windows long, bytes binary")


def repeated_windows(data: np.ndarray, sizes: np.ndarray, windows: np.ndarray, place: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that also occur at a smaller place, from one suffix array over all segments.

    ``data`` holds the segments end to end; in each, the first ``windows``
    positions start a window, the first one standing at ``place``.  Returns
    segment, first and last position of each stretch of repeats.
    """
    text = Text(data, np.cumsum(sizes))
    segment = np.repeat(np.arange(len(sizes)), sizes + 1)
    offset = np.arange(len(segment)) - (np.cumsum(sizes + 1) - sizes - 1)[segment]
    order = suffix_array(text)
    order = order[offset[order] < windows[segment[order]]]
    # Common prefixes with the suffix sorted just before, computed in text order.
    before = np.full(len(segment), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    prefix = np.zeros(len(segment), np.int64)
    prefix[at] = text.common_prefix(at, before[at], length)
    group = np.flatnonzero(prefix[order] < length)
    where = place[segment[order]] + offset[order]
    earliest = np.repeat(np.minimum.reduceat(where, group), np.diff(np.append(group, len(order))))
    found = np.sort(order[where > earliest])
    starts = np.flatnonzero(np.append(True, np.diff(found) > 1)) if len(found) else found
    ends = np.append(starts[1:], len(found)) - 1 if len(found) else found
    return segment[found[starts]], offset[found[starts]], offset[found[ends]]


def _shard_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Spans of repeats among segments that share an anchor, by one suffix array per shard."""
    def run(batches):
        for table in whole_groups(_slices(batches, _ARRAY_RUNS), "anchor", _ARRAY_RUNS):
            data, bounds = text_bytes(table["bytes"].combine_chunks())
            doc, start, windows = (table[c].to_numpy() for c in ("doc", "start", "windows"))
            _, rank = np.unique(doc, return_inverse=True)
            row, first, last = repeated_windows(data, np.diff(bounds), windows, (rank << 32) + start, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array(start[row] + first), pa.array(start[row] + last + length)],
                ["doc", "begin", "end"])

    return (segments.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "doc long, begin long, end long"))


def repeated_spans(docs: DataFrame, length: int = 100, shard_runs: int = _SHARD_RUNS) -> DataFrame:
    """Spans ``(doc, begin, end)`` of bytes covered by a string of ``length`` bytes seen earlier.

    ``docs``: ``doc`` (long) and ``text``.  Spans may overlap.  An anchor with
    more than ``shard_runs`` different runs is cut again by another anchor,
    until every shard is small.
    """
    sifted = stored(_sift(_runs(docs, length)), "runs")
    spans, seed = [], 0
    while True:
        spans.append(sifted.filter("repeat").select(
            "doc", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end")))
        open_ = sifted.filter("not repeat").drop("repeat", "content", "known")
        hot = stored(open_.groupBy("anchor").count().filter(F.col("count") > shard_runs).select("anchor"), "anchors")
        crowded = not hot.isEmpty()
        small = open_.join(hot, "anchor", "left_anti") if crowded else open_
        spans.append(stored(_shard_repeats(small if seed else _with_bytes(small, docs, length), length), "spans"))
        if not crowded:
            break
        large = open_.join(hot, "anchor", "left_semi")
        seed += 1
        sifted = stored(_sift(_finer_runs(large if seed > 1 else _with_bytes(large, docs, length), length, seed)),
                        "runs")
    out = spans[0]
    for more in spans[1:]:
        out = out.unionByName(more)
    return out


def cut_spans(data: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the bytes of any span, and how many separate stretches went."""
    if not len(begins):
        return data, 0
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(np.append(True, begins[1:] > ends[:-1]))
    ends = ends[np.append(apart[1:], len(ends)) - 1].tolist()
    begins = begins[apart].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)])), len(begins)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   carry: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_spans``, ``kept`` (bytes left) and the ``carry`` columns of every document.

    A byte goes if a string of ``length`` bytes over it also starts earlier:
    in a document of smaller id, or before in the same one.  Strings never
    cross documents.  Null texts are empty; repeated rows of one id count as
    one document and are cut alike, and so do rows without an id, which come before all others; an empty
    table gives an empty result.
    With ``as_text`` what is left is a string, without the remains of
    characters that were cut in half.
    """
    no_id = F.lit(-(1 << 63))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc"), F.col(text_col).alias("text"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    spans = (repeated_spans(rows.drop("carried"), length).groupBy("doc")
             .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")))

    def run(batches):
        for batch in text_slices(batches, "text"):
            kept, counts, sizes = [], [], []
            for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begins", "ends"))):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                cuts = [np.asarray(x.values) if x.is_valid else np.empty(0, np.int64) for x in (begins, ends)]
                left, n = cut_spans(data, *cuts)
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                counts.append(n)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(kept, pa.string() if as_text else pa.binary()), batch.column("carried")],
                ["doc", "n_bytes", "n_spans", "kept", "carried"])

    joined = rows.join(spans, "doc", "left").select("doc", "text", "begins", "ends", "carried")
    schema = (StructType().add("doc", "long").add("n_bytes", "long").add("n_spans", "long")
              .add("kept", "string" if as_text else "binary").add(rows.schema["carried"]))
    return joined.mapInArrow(run, schema).select(F.nullif("doc", no_id).alias(id_col), "n_bytes", "n_spans", "kept",
                                                 *(F.col("carried")[c].alias(c) for c in carry))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
