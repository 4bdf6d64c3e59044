"""A trie of conversation prefixes, counted in node tables with minimal perfect hashing.

Every prefix of turns has a 128-bit digest; each distinct one is a node.  A node
is owned by its smallest conversation, so all ancestors of a node are prefixes of
its owner.  Conversations are dealt to shards.  A shard enumerates its distinct
digests, gives each a slot of a minimal perfect hash (verified against the digest
kept there), scatters the counts of the nodes it owns into flat arrays and adds
them up along parent slots, deepest first.  Subtree counts are sums, so a node
shared by many shards gets its total by adding theirs; no shard needs to hold a
whole subtree, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.common import stored
from storecast.operators.series import BLOCK, DEFAULT_BLOCK_ROWS, POS, number_rows

_NODE = ["hi", "lo"]
_PARENT = ["parent_hi", "parent_lo"]
_COUNTS = ["n_children", "n_leaves", "saved_tokens"]

BLOCK_TURNS = 1 << 16
"""Turns of one conversation that a shard takes at most; longer ones are cut into blocks."""

SHARD_ROWS = 1 << 18
"""Prefixes a shard holds on average."""

HOT_CHILDREN = 1 << 16
"""Nodes with more children than this are joined to them by broadcast; at most one node in so many is one."""


class NodeTable:
    """Slots 0 to n - 1 for n distinct digests, each given as two 64-bit halves.

    Level by level, digests that are alone at their place of a bitmap are
    settled there and the others go on to the next level; a slot is the number
    of settled places before it.
    """

    def __init__(self, hi: np.ndarray, lo: np.ndarray):
        self.levels, self.hi, self.lo = [], np.empty_like(hi), np.empty_like(lo)
        before = 0
        while len(hi):
            at = self._place(hi, lo, len(self.levels), 2 * len(hi))
            alone = np.bincount(at, minlength=2 * len(hi)) == 1
            slots = before - 1 + np.cumsum(alone, dtype=np.int64)
            settled = alone[at]
            self.hi[slots[at[settled]]], self.lo[slots[at[settled]]] = hi[settled], lo[settled]
            self.levels.append((alone, slots))
            before += int(settled.sum())
            hi, lo = hi[~settled], lo[~settled]

    @staticmethod
    def _place(hi: np.ndarray, lo: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = hi.view(np.uint64) ^ (lo.view(np.uint64) + np.uint64(level * 2 + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 where the table doesn't hold it."""
        out, open_ = np.full(len(hi), -1), np.arange(len(hi))
        for level, (alone, slots) in enumerate(self.levels):
            at = self._place(hi[open_], lo[open_], level, len(alone))
            found = open_[alone[at]]
            slot = slots[at[alone[at]]]
            out[found] = np.where((self.hi[slot] == hi[found]) & (self.lo[slot] == lo[found]), slot, -1)
            open_ = open_[~alone[at]]
        return out


def subtree_sums(hi: np.ndarray, lo: np.ndarray, parent_hi: np.ndarray, parent_lo: np.ndarray,
                 depth: np.ndarray, cut: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of nodes, and the columns of ``own`` added up over their subtrees.

    The first column counts children: it is added to the parent alone.  Rows of
    one node may be repeated.  A ``cut`` node adds to its parent, but not to the
    nodes above; that parent gets a result row of its own.
    """
    order = np.lexsort((lo, hi))
    first = order[np.append(True, (np.diff(hi[order]) != 0) | (np.diff(lo[order]) != 0))]
    table = NodeTable(hi[first], lo[first])
    slot = table.slots(hi, lo)
    parent, depths = np.full(len(first), -1), np.zeros(len(first), np.int64)
    parent[slot], depths[slot] = np.where(cut, -1, table.slots(parent_hi, parent_lo)), depth
    total = np.zeros((len(first), own.shape[1]), np.int64)
    np.add.at(total, slot, own)
    born = total[:, 0].copy()
    total[:, 0] = 0
    np.add.at(total[:, 0], parent[parent >= 0], born[parent >= 0])
    by_depth = np.argsort(-depths, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(total[:, 1:], parent[level], total[level, 1:])
    row = np.flatnonzero(cut)
    row = row[np.unique(slot[row], return_index=True)[1]]
    above = np.column_stack([born[slot[row]], total[slot[row], 1:]])
    return (np.append(table.hi, parent_hi[row]), np.append(table.lo, parent_lo[row]), np.concatenate([total, above]))


def _digest_half(digest: Column, half: int) -> Column:
    return F.conv(F.substring(digest, 1 + 16 * half, 16), 16, -10).cast("long")


def _prefixes(turns: DataFrame, conversations: DataFrame, block_turns: int) -> DataFrame:
    """One row per conversation and depth, from the root on, with the prefix's digest and its parent's."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = (turns.filter("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
                    F.octet_length(text).cast("long").alias("n_bytes")))
    numbered = (number_rows(rows, ["conv_id", "turn", "digest"])
                .withColumn(BLOCK, F.floor(F.col(POS) / DEFAULT_BLOCK_ROWS)))
    # Starts and lengths go back by block and conversation, so no key holds more than a block of rows.
    parts = numbered.groupBy(BLOCK, "conv_id").agg(F.min(POS).alias("_start"), F.count(F.lit(1)).alias("_n"))
    whole = parts.groupBy("conv_id").agg(F.min("_start").alias("_start"), F.sum("_n").alias("n_turns"))
    depth = F.col(POS) - F.col("_start") + 1
    placed = (numbered.join(parts.drop("_start", "_n").join(whole, "conv_id"), [BLOCK, "conv_id"])
              .select("conv_id", depth.alias("depth"), "n_turns", "n_bytes",
                      *[_digest_half(F.col("digest"), i).alias(f"turn_{c}") for i, c in enumerate(_NODE)])
              .withColumn("block", F.floor((F.col("depth") - 1) / block_turns))
              .withColumns({f"_{c}": F.xxhash64(f"turn_{c}", "depth", F.lit(c)) for c in _NODE}))
    # A prefix's digest joins the digests of its turns, each mixed with its depth, by exclusive or.
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.filter(F.col("n_turns") > block_turns).groupBy("conv_id", "block")
               .agg(*[F.bit_xor(f"_{c}").alias(f"_{c}") for c in _NODE])
               .select("conv_id", "block", *[F.bit_xor(f"_{c}").over(earlier).alias(f"before_{c}") for c in _NODE]))
    prefix = (placed.withColumns({c: F.bit_xor(f"_{c}").over(so_far) for c in _NODE})
              .join(carried, ["conv_id", "block"], "left")
              .withColumns({c: F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in _NODE})
              .withColumns({p: F.col(c).bitwiseXOR(F.col(f"_{c}")) for p, c in zip(_PARENT, _NODE)}))
    columns = ["conv_id", "depth", "block", *_NODE, *_PARENT, "turn_hi", "turn_lo", "n_bytes", "ends"]
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = (conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
             .join(whole.select("conv_id", "n_turns"), "conv_id", "left")
             .select("conv_id", *[zero.alias(c) for c in ("depth", "block", *_NODE)], *[none.alias(c) for c in _PARENT],
                     *[zero.alias(c) for c in ("turn_hi", "turn_lo", "n_bytes")], F.isnull("n_turns").alias("ends")))
    return prefix.withColumn("ends", F.col("depth") == F.col("n_turns")).select(*columns).unionByName(roots)


def _nodes(prefixes: DataFrame) -> DataFrame:
    """Distinct prefixes with their members counted; fails if two of them share a digest."""
    facts = F.struct("depth", *[F.coalesce(c, F.lit(0)).alias(c) for c in _PARENT], "turn_hi", "turn_lo", "n_bytes")
    return (prefixes.groupBy(*_NODE)
            .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                 F.count_if(~F.col("ends")).alias("_go_on"), F.min(facts).alias("_facts"), F.max(facts).alias("_other"))
            .withColumn("_facts", F.when(F.col("_facts") == F.col("_other"), F.col("_facts"))
                        .otherwise(F.raise_error(F.lit("two conversation prefixes share a digest"))))
            .select(*_NODE, "conv_id", "n_convs", "_go_on", "_facts.depth",
                    *[F.when(F.col("_facts.depth") > 0, F.col(f"_facts.{c}")).alias(c) for c in _PARENT],
                    "_facts.n_bytes"))


def _counts_of_owners(nodes: DataFrame, prefixes: DataFrame, block_turns: int) -> DataFrame:
    """Each node's own counts as a row of its owner, and what its owner's later blocks add to earlier ones.

    The last node of a block gets the next block's counts from its child
    there, so they are added one node further up.
    """
    own = nodes.select(
        "conv_id", "depth", *_NODE, *_PARENT, F.col("depth").cast("boolean").cast("long").alias("n_children"),
        (F.col("_go_on") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    edges = (prefixes.filter((F.col("depth") > 0) & ((F.col("depth") + 1) % block_turns == 0))
             .select("conv_id", "depth", *_NODE, *_PARENT, *[zero.alias(c) for c in _COUNTS],
                     F.floor((F.col("depth") + 1) / block_turns).alias("block")))
    sums = (own.filter(F.col("depth") > block_turns)
            .groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block"))
            .agg(*[F.sum(c).alias(c) for c in _COUNTS[1:]])
            .select("conv_id", none.alias("depth"), *[none.alias(c) for c in [*_NODE, *_PARENT]],
                    zero.alias("n_children"), *_COUNTS[1:], "block"))
    from_here_on = (Window.partitionBy("conv_id").orderBy(F.desc("block"))
                    .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (edges.unionByName(sums).withColumns({c: F.sum(c).over(from_here_on) for c in _COUNTS[1:]})
               .filter("depth is not null").drop("block"))
    return own.unionByName(carried)


def _shard_sums(batches):
    """Subtree counts of one shard's nodes."""
    held = [batch for batch in batches if batch.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        # The root's missing parent becomes a digest that is in no table.
        parents = [table[c].fill_null(-1).to_numpy() for c in _PARENT]
        column = [table["hi"].to_numpy(), table["lo"].to_numpy(), *parents, table["depth"].to_numpy(),
                  table["cut"].to_numpy()]
        hi, lo, total = subtree_sums(*column, np.stack([table[c].to_numpy() for c in _COUNTS], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(hi), pa.array(lo), *map(pa.array, total.T)], [*_NODE, *_COUNTS])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS,
                shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' prefixes, and the node at which each conversation ends.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; null roles and texts
    count as empty, turns go in order of ``turn``, nulls first, equal ones by
    digest.  ``conversations`` (``conv_id``) adds conversations without turns;
    they end at the root.  Rows without a ``conv_id`` and other columns are
    ignored; without conversations there are no nodes.

    Nodes: ``hi``, ``lo`` (the digest), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``: UTF-8 bytes that sharing each node of the
    subtree saves.  Ends: ``conv_id``, ``hi``, ``lo``.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    prefixes = stored(_prefixes(turns, ids, block_turns), "prefixes")
    nodes = stored(_nodes(prefixes), "nodes")
    zero = F.lit(0).cast("long")
    shape = prefixes.select("conv_id", "depth", *_NODE, *_PARENT, *[zero.alias(c) for c in _COUNTS])
    block = F.greatest(F.floor((F.col("depth") - 1) / block_turns), F.lit(0))
    rows = (shape.unionByName(_counts_of_owners(nodes, prefixes, block_turns))
            .withColumn("cut", (F.col("depth") > 1) & ((F.col("depth") - 1) % block_turns == 0)))
    shards = -(-(prefixes.count() + nodes.count()) // shard_rows)
    sums = (rows.repartition(max(shards, 1), F.xxhash64("conv_id", block)).drop("conv_id")
            .mapInArrow(_shard_sums, ", ".join(f"{c} long" for c in [*_NODE, *_COUNTS]))
            .groupBy(*_NODE).agg(*[F.sum(c).alias(c) for c in _COUNTS]))
    counted = stored(nodes.drop("_go_on", "n_bytes").join(sums, _NODE), "counted_nodes")
    return _with_parents(counted), prefixes.filter("ends").select("conv_id", *_NODE)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Look up each parent's conversation; parents of very many children are few, and are broadcast."""
    parents = nodes.select(*[F.col(c).alias(p) for c, p in zip(_NODE, _PARENT)], "conv_id", "n_children")
    hot = parents.filter(F.col("n_children") > HOT_CHILDREN).select(*_PARENT, F.col("conv_id").alias("_hot"))
    rest = parents.filter(F.col("n_children") <= HOT_CHILDREN).select(
        *[F.col(p).alias(f"_{p}") for p in _PARENT], F.col("conv_id").alias("_rest"))
    found = nodes.join(F.broadcast(hot), _PARENT, "left")
    # Children that have theirs, and the root, are spread by their own digest instead.
    settled = F.isnotnull("_hot") | F.isnull("parent_hi")
    keyed = found.withColumns({f"_{p}": F.when(settled, F.col(c)).otherwise(F.col(p)) for c, p in zip(_NODE, _PARENT)})
    parent = F.when(F.col("depth") > 0, F.coalesce("_hot", "_rest"))
    return (keyed.join(rest, [f"_{p}" for p in _PARENT], "left")
            .select(*_NODE, "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", *_COUNTS))


def summarised_trie(turns: DataFrame, conversations: DataFrame | None = None, **sizes: int) -> DataFrame:
    """The nodes of ``prefix_trie``, each with a digest of the conversations that end there.

    The digest needs a node's conversations in order; they are streamed, never
    held.  ``sizes`` are those of ``prefix_trie``.
    """
    nodes, ends = prefix_trie(turns, conversations, **sizes)

    def run(batches):
        node, digest = None, None
        for batch in batches:
            for hi, lo, conv in zip(*(batch[c].to_pylist() for c in (*_NODE, "conv_id"))):
                if (hi, lo) != node:
                    if node:
                        yield _end_row(node, digest)
                    node, digest = (hi, lo), hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
        if node:
            yield _end_row(node, digest)

    digests = (ends.select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
               .mapInArrow(run, "hi long, lo long, ends_sha256 string"))
    nobody = hashlib.sha256().hexdigest()
    return (nodes.join(digests, _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *_COUNTS,
                    F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")))


def _end_row(node: tuple[int, int], digest) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])],
                                      [*_NODE, "ends_sha256"])
