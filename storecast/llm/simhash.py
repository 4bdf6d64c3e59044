"""Near-duplicate detection by SimHash fingerprints and BK-trees.

Each text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked.  Two fingerprints within
``radius`` bits agree on at least one of ``radius + 1`` bit blocks, so equal
block values form the shards.  Every shard is indexed by a BK-tree (children
keyed by their Hamming distance to the parent), which is sent to each slice of
the shard's fingerprints; a lookup follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storecast.llm.common import (connected_components, local_roots, split_groups, stored, text_slices,
                                  whole_groups)
from storecast.sources.tables import read_table

SEED = 42
_BLOCK = 1 << 16
_LOOKUPS = 256


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles.

    A-Z is lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words (or null) has
    fingerprint 0.  A bit is 1 if more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    n = len(words) - words_per_shingle + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        size = min(_BLOCK, n - start)
        block = np.fromiter(hashes, np.dtype("<u8"), size)
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(size, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


class BKForest:
    """One BK-tree per shard, built and searched for all shards at once."""

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        """``shard``: tree of each value (any long); ``value``: distinct 64-bit values in a tree."""
        self.value = value
        self.shards, root, tree = np.unique(shard, return_index=True, return_inverse=True)
        self.roots = root
        at = root[tree]
        left = np.flatnonzero(at != np.arange(len(value)))
        edges, children = [], []
        while len(left):
            distance = np.bitwise_count(value[left] ^ value[at[left]]).astype(np.int64)
            edge, first, which = np.unique(at[left] * 65 + distance, return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(left[first])
            at[left] = left[first][which]
            left = left[at[left] != left]
        edge = np.concatenate(edges) if edges else np.empty(0, np.int64)
        order = np.argsort(edge)
        self.edge = edge[order]
        self.child = np.concatenate(children)[order] if edges else np.empty(0, np.int64)

    def within(self, shard: np.ndarray, value: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``value``, position in the forest) at ``radius`` bits or fewer."""
        if not len(self.value):
            return
        tree = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
        known = np.flatnonzero(self.shards[tree] == shard)
        # Lookups run in blocks, so that pairs under comparison stay few.
        for start in range(0, len(known), _LOOKUPS * 16):
            asks = known[start:start + _LOOKUPS * 16]
            node = self.roots[tree[asks]]
            stack = [(asks, node)]
            while stack:
                asks, node = stack.pop()
                if len(asks) > 1 << 20:
                    half = len(asks) // 2
                    stack += [(asks[:half], node[:half]), (asks[half:], node[half:])]
                    continue
                distance = np.bitwise_count(value[asks] ^ self.value[node]).astype(np.int64)
                near = distance <= radius
                if near.any():
                    yield asks[near], node[near]
                low = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), side="right")
                count = high - low
                total = int(count.sum())
                if total:
                    step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                    stack.append((np.repeat(asks, count), self.child[np.repeat(low, count) + step]))


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    def run(batches):
        for batch in text_slices(batches, "text"):
            values = [fingerprint(t, words_per_shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, fingerprint long"))


def _links(nodes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Links (a, b) that join all nodes whose fingerprints are within ``radius`` bits.

    Each tile returns its own components as stars, so a group of k alike
    fingerprints gives k links, not k squared.
    """
    bounds = np.linspace(0, 64, radius + 2).astype(int)
    cells = F.array(*(
        F.xxhash64(F.lit(i), F.shiftrightunsigned("fingerprint", int(lo)).bitwiseAND((1 << int(hi - lo)) - 1))
        for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]))))
    tiles = split_groups(nodes.withColumn("cell", F.explode(cells)), "cell", "fingerprint", tile_rows)

    def run(batches):
        for table in whole_groups(batches, "tile", 4 * tile_rows):
            tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
            value = table["fingerprint"].to_numpy().view(np.uint64)
            tree, asks = (np.flatnonzero(table[c].to_numpy()) for c in ("left", "right"))
            forest = BKForest(tile[tree], value[tree])
            root = np.arange(len(node))
            for a, b in forest.within(tile[asks], value[asks], radius):
                a, b = asks[a], tree[b]
                apart = node[a] != node[b]
                known = local_roots(len(node), np.concatenate([np.arange(len(node)), a[apart]]),
                                    np.concatenate([root, b[apart]]))
                root = known
            linked = root != np.arange(len(node))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return (tiles.select("tile", "left", "right", "fingerprint", "node")
            .repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 4, radius: int = 4, tile_rows: int = 4096) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` (smallest id reachable) of every row.

    Null and empty texts share fingerprint 0 and are linked like any others;
    repeated rows stay, each with the component of its text; rows without an id
    link nothing; an empty table gives an empty result; other columns are ignored.
    """
    prints = stored(_fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint_nodes")
    components = connected_components(_links(nodes.filter("node is not null"), radius, tile_rows))
    rooted = (nodes.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(rooted, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
