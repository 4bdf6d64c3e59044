"""Mixing sources to target weights with a hierarchical token budget.

Weights are propagated through a tree such as domain, language, source.  What
a node cannot supply is shared out among its siblings first, and only what all
of them lack goes up to their parent's siblings.  Every leaf then yields a
prefix of its documents, by tokens, in an order seeded for each epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm.common import stored
from storecast.sources.tables import read_table

_SLICES = 1024


def share_budget(budget: float, weights: Sequence[float], supply: Sequence[float]) -> list[float]:
    """Split ``budget`` by weight; what one cannot supply goes to the others by weight."""
    given = [0.0] * len(weights)
    open_ = [i for i, s in enumerate(supply) if s > 0 and weights[i] > 0]
    while open_ and budget > 0:
        total = sum(weights[i] for i in open_)
        short = [i for i in open_ if budget * weights[i] / total >= supply[i]]
        if not short:
            for i in open_:
                given[i] = budget * weights[i] / total
            break
        for i in short:
            given[i] = supply[i]
        budget -= sum(supply[i] for i in short)
        open_ = [i for i in open_ if i not in short]
    return given


def leaf_budgets(budget: float, supply: Mapping[tuple, float], weights: Mapping[tuple, float],
                 path: tuple = ()) -> dict[tuple, float]:
    """Tokens for every leaf of the tree.

    ``supply``: tokens by leaf path; ``weights``: by the path of any node,
    1 where none is given.  A node's supply is that of all leaves below it.
    """
    if path in supply:
        return {path: min(budget, supply[path])}
    children: dict[tuple, float] = {}
    for leaf, tokens in supply.items():
        if leaf[:len(path)] == path:
            child = leaf[:len(path) + 1]
            children[child] = children.get(child, 0) + tokens
    names = sorted(children, key=repr)
    given = share_budget(budget, [weights.get(c, 1.0) for c in names], [children[c] for c in names])
    out = {}
    for child, tokens in zip(names, given):
        below = {leaf: s for leaf, s in supply.items() if leaf[:len(child)] == child}
        out.update(leaf_budgets(tokens, below, weights, child))
    return out


def mix(docs: DataFrame, levels: Sequence[str], id_col: str, tokens_col: str, weights: Mapping[tuple, float],
        share: float, epochs: int = 1, seed: int = 23) -> DataFrame:
    """Pick documents so that the tree over ``levels`` meets its target weights.

    The budget is ``share`` of all tokens; a leaf can give all its documents
    up to ``epochs`` times.  Returns ``id_col``, the levels, the tokens and
    ``epoch`` (from 0), one row per document and epoch picked.  A null level is
    a branch of its own; null token counts are 0; repeated rows are picked
    separately; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    leaf = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in levels))
    rows = stored(docs.select(id_col, *levels, F.coalesce(F.col(tokens_col), F.lit(0)).cast("long").alias(tokens_col),
                              leaf.alias("leaf")), "mix_rows")
    # One row per leaf of the tree, not per document.
    leaves = rows.groupBy("leaf", *levels).agg(F.sum(tokens_col).alias("tokens")).collect()
    supply = {tuple(r[c] for c in levels): r["tokens"] for r in leaves}
    given = leaf_budgets(share * sum(supply.values()), {k: v * epochs for k, v in supply.items()}, weights)
    plan = []
    for r in leaves:
        path = tuple(r[c] for c in levels)
        whole = min(int(given[path] // r["tokens"]), epochs) if r["tokens"] else 1
        plan += [(r["leaf"], e, r["tokens"]) for e in range(whole)]
        if whole < epochs and r["tokens"]:
            plan.append((r["leaf"], whole, int(given[path] - whole * r["tokens"])))
    # A row per leaf and epoch; joined by broadcast, so that a hot leaf is not dealt to one task.
    plan = spark.createDataFrame(plan, "leaf long, epoch int, _budget long")

    turn = F.xxhash64(F.col(id_col), F.lit(seed), F.col("epoch"))
    wanted = rows.join(F.broadcast(plan), "leaf").withColumn("_turn", turn).withColumn(
        "_slice", F.shiftrightunsigned("_turn", 64 - _SLICES.bit_length() + 1))
    # Sums by slice of the order come first, so no leaf is ever ranked in one task.
    sums = wanted.groupBy("leaf", "epoch", "_slice").agg(F.sum(tokens_col).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("leaf", "epoch").orderBy("_slice")) - F.col("_sum")
    sums = sums.select("leaf", "epoch", "_slice", before.alias("_before"))
    within = (Window.partitionBy("leaf", "epoch", "_slice").orderBy("_turn", id_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (wanted.withColumn("_upto", F.sum(tokens_col).over(within))
            .join(sums, ["leaf", "epoch", "_slice"])
            .filter(F.col("_before") + F.col("_upto") <= F.col("_budget"))
            .select(id_col, *levels, tokens_col, "epoch"))


def with_mixing_levels(docs: DataFrame) -> DataFrame:
    """``doc_id``, domain (long or short form), language, source and white-space tokens of documents."""
    tokens = F.regexp_count("text", F.lit(r"\S+"))
    return (docs.select("doc_id", "lang", "source", F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
            .withColumn("domain", F.when(F.col("tokens") >= 500, "long").otherwise("short")))


LEVELS = ("domain", "lang", "source")
WEIGHTS = {("long",): 0.6, ("short",): 0.4, ("long", "en"): 3.0, ("short", "en"): 3.0}
"""Long form gets 60%, English three times the share of another language, sources are even."""


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents picked to the target weights, for half of all tokens and up to two epochs."""
    docs = with_mixing_levels(read_table(spark, tables_dir, "documents"))
    return mix(docs, LEVELS, "doc_id", "tokens", WEIGHTS, share=0.5, epochs=2)
