"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed character n-grams.  The weights of each
language are trained by follow-the-regularised-leader with elastic-net
penalties, and a temperature fitted on rows kept aside calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storecast.llm.common import text_slices
from storecast.sources.tables import read_table

UNKNOWN = "und"
_BUCKETS = 1 << 16
_ORDERS = (1, 2, 3)
_SCALE = 30.0
_SLICE_BYTES = 1 << 18


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of all texts, laid end to end, and the bounds between texts.

    Texts are lower-cased and padded with a blank.  N-grams never cross texts:
    places where one would are given the spare bucket ``_BUCKETS``.
    """
    texts = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    ends = np.cumsum(sizes)
    grams = np.full((len(_ORDERS), len(codes)), _BUCKETS, np.int32)
    value = np.zeros(len(codes), np.uint32)
    for n in range(1, max(_ORDERS) + 1):
        value = value[:len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1:] + np.uint32(n)
        if n in _ORDERS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA77)
            row = grams[_ORDERS.index(n)]
            row[:len(value)] = mixed >> np.uint32(16)
            for back in range(1, n):
                row[np.maximum(ends - back, 0)] = _BUCKETS
    return grams, np.concatenate([[0], ends])


@dataclass
class LanguageModel:
    """Weights (bucket, language), already multiplied by the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        grams, bounds = ngram_buckets(texts)
        table = np.vstack([self.weights, np.zeros(self.weights.shape[1])]).astype(np.float32)
        total = np.zeros((len(texts), self.weights.shape[1]))
        for row in grams:
            total += np.add.reduceat(table[row], bounds[:-1], axis=0, dtype=np.float64)
        return _SCALE * total / (len(_ORDERS) * np.diff(bounds)[:, None])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language and its calibrated probability, for each text."""
        chances = _softmax(self.logits(texts) / self.temperature)
        best = chances.argmax(axis=1)
        return [self.languages[i] for i in best], chances[np.arange(len(best)), best]


def _softmax(logits: np.ndarray) -> np.ndarray:
    power = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return power / power.sum(axis=-1, keepdims=True)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of all training documents each bucket occurs."""
    def run(batches):
        found = np.zeros(_BUCKETS + 1, np.int64)
        last = np.zeros(_BUCKETS + 1, np.int64)
        for batch in text_slices(batches, "text"):
            grams, bounds = ngram_buckets(batch.column("text"))
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = grams[:, start:end].ravel()
                at = np.arange(len(own))
                last[own] = at
                found[own[last[own] == at]] += 1
        held = np.flatnonzero(found[:_BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bucket", "docs"])

    counts = docs.select("text").mapInArrow(run, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs"))
    frequencies = np.zeros(_BUCKETS)
    for bucket, n in counts.collect():
        frequencies[bucket] = n
    return frequencies


def _features(docs: DataFrame) -> Iterator[tuple[str, bool, np.ndarray, np.ndarray]]:
    """Language, calibration flag, distinct buckets and term frequencies of bounded sample rows."""
    def run(batches):
        for batch in text_slices(batches, "text"):
            grams, bounds = ngram_buckets(batch.column("text"))
            buckets, shares = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                held, count = np.unique(grams[:, start:end], return_counts=True)
                real = held < _BUCKETS
                buckets.append(held[real])
                shares.append((count[real] / (len(_ORDERS) * (end - start))).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("aside"), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], ["lang", "aside", "buckets", "shares"])

    rows = docs.select("text", "lang", "aside").mapInArrow(
        run, "lang string, aside boolean, buckets array<int>, shares array<float>")
    table = rows.toArrow().combine_chunks()
    buckets, shares = (table[c].combine_chunks() for c in ("buckets", "shares"))
    bounds = buckets.offsets.to_numpy()
    buckets, shares = buckets.values.to_numpy(), shares.values.to_numpy()
    for lang, aside, start, end in zip(table["lang"].to_pylist(), table["aside"].to_pylist(), bounds, bounds[1:]):
        yield lang, aside, buckets[start:end], shares[start:end]


def fit_ftrl(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, width: int, epochs: int = 4,
             alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01, seed: int = 5) -> np.ndarray:
    """Follow-the-regularised-leader for multinomial logistic regression.

    ``rows``: class, distinct features and their values.  Weights are zero
    until the evidence for a feature outgrows the L1 penalty, so the model
    stays sparse; returns them as (width, classes).
    """
    z, n = np.zeros((width, classes)), np.zeros((width, classes))
    shuffle = np.random.default_rng(seed)

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for i in shuffle.permutation(len(rows)):
            label, at, value = rows[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            error = _softmax(value @ w)
            error[label] -= 1
            gradient = value[:, None] * error
            squares = gradient * gradient
            z[at] = zi + gradient - (np.sqrt(ni + squares) - np.sqrt(ni)) / alpha * w
            n[at] = ni + squares
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 241)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train_language_model(docs: DataFrame, rows_per_language: int = 1500) -> LanguageModel:
    """Fit on ``docs`` (``text``, ``lang``), leaving out rows with either of them null.

    Document frequencies come from all rows.  The regression itself is fitted
    on a sample of about ``rows_per_language`` different texts of each language,
    drawn by a hash of the text, so a text found everywhere can't fill it; a
    fifth of the sample is kept aside for the temperature.
    """
    docs = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = {r["lang"]: r for r in docs.groupBy("lang").agg(
        F.count("text").alias("rows"), F.approx_count_distinct("text").alias("texts")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((_BUCKETS, 1)))
    frequencies = _document_frequencies(docs)
    idf = np.log((1 + sum(r["rows"] for r in counts.values())) / (1 + frequencies)) + 1
    drawn = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, rows_per_language / counts[k]["texts"])))
    sample = (docs.withColumn("draw", drawn).filter(F.col("draw") < share[F.col("lang")])
              .dropDuplicates(["text", "lang"])
              .withColumn("aside", F.pmod(F.xxhash64("text", F.lit(12)), F.lit(5)) == 0))
    rows = [(languages.index(lang), aside, at, _SCALE * idf[at] * value)
            for lang, aside, at, value in sorted(_features(sample), key=lambda r: (r[0], len(r[2]), float(r[3].sum())))]
    weights = fit_ftrl([(y, at, x) for y, aside, at, x in rows if not aside], len(languages), _BUCKETS)
    kept = [(y, x @ weights[at]) for y, aside, at, x in rows if aside]
    temperature = fit_temperature(np.array([s for _, s in kept]), np.array([y for y, _ in kept], int))
    return LanguageModel(languages, weights * idf[:, None], temperature)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, in place of columns of those names.

    The whole text counts.  Texts that are null or have no letter get ``und``
    and score 0.
    """
    docs = docs.drop("lang_pred", "score")
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct("*").alias("record"), lettered.alias("lettered"))
    at = docs.columns.index(text_col)

    def run(batches):
        # The text is read from the record, so that it's sent and held once.
        named = (b.append_column("text", pc.struct_field(b.column("record"), [at])) for b in batches)
        for batch in text_slices(named, "text", _SLICE_BYTES):
            languages, score = model.predict(batch.column("text"))
            known = batch.column("lettered")
            yield pa.RecordBatch.from_arrays(
                [batch.column("record"), pc.if_else(known, pa.array(languages, pa.string()), UNKNOWN),
                 pc.if_else(known, pa.array(score), 0.0)], ["record", "lang_pred", "score"])

    schema = StructType([rows.schema["record"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema).select("record.*", "lang_pred", "score")


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
