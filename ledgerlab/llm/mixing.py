"""Mixing of sources to target weights under a token budget.

Documents form a tree, for example domain, language, source.  Weights say how
siblings share their parent's tokens.

1. The budget flows down the tree.  A node never gets more than its documents
   can give in ``max_epochs`` passes; what it leaves goes to its siblings in
   proportion to their weights, and only what all siblings together cannot
   take reaches the parent's own siblings.
2. Each leaf repeats its documents in full epochs, then adds a prefix of one
   more epoch, in that epoch's own seeded order, up to its last token.

Texts are read twice (to count tokens, to emit rows) and never shuffled.  A
leaf of any size is cut by a histogram of its order, so no leaf is gathered in
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlab.llm.tables import lookup_table
from ledgerlab.session import reliable_checkpoint

BUCKET_BITS = 12


def token_count(text: Column) -> Column:
    """White-space separated words of a text, the measure of budgets; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` over its children: adds ``grant``.

    ``nodes`` has ``parents``, ``capacity``, ``weight``, ``budget`` (the
    parent's, at most the children's joint capacity) and ``path``.  Children
    fill up in order of capacity per weight; the others share the rest by
    weight.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "path")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    family = Window.partitionBy(*parents)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    marked = nodes.withColumn("_full", F.col("capacity") * F.sum("weight").over(onward) <= F.col("weight") * left)
    rest = F.col("budget") - F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(0)).over(family)
    weights = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(family)
    return marked.withColumn("grant", F.when(F.col("_full"), F.col("capacity"))
                             .otherwise(rest * F.col("weight") / weights)).drop("_full", "budget")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float],
                 budget: int | None, max_epochs: int) -> DataFrame:
    """Tokens granted to each leaf: the columns of ``leaves`` (levels, ``supply``) and ``grant``.

    ``weights`` maps a path (level values joined by ``/``) to its weight among
    its siblings; others weigh 1.  Without a ``budget`` the mix is as large as
    the documents themselves.
    """
    listed = F.from_json(F.lit("{}"), "map<string,double>")
    if weights:
        listed = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    size = F.sum("supply") if budget is None else F.least(F.lit(budget), F.sum("supply") * max_epochs)
    granted = leaves.groupBy().agg(size.cast("double").alias("budget")).withColumn("_root", F.lit(0))
    parents = ["_root"]
    tree = leaves.withColumn("_root", F.lit(0))
    for depth in range(1, len(levels) + 1):
        here = ["_root", *levels[:depth]]
        nodes = (tree.groupBy(*here).agg((F.sum("supply") * max_epochs).cast("double").alias("capacity"))
                 .withColumn("path", F.concat_ws("/", *levels[:depth])))
        nodes = nodes.withColumn("weight", F.coalesce(F.element_at(listed, F.col("path")), F.lit(1.0)))
        granted = share_out(nodes.join(granted, parents), parents).select(*here, F.col("grant").alias("budget"))
        parents = here
    return (tree.join(granted, parents).drop("_root").withColumnRenamed("budget", "grant"))


def _order(content: Column, epoch: Column, seed: int) -> Column:
    """A document's place in an epoch: a seeded hash of its content."""
    return F.xxhash64(content, epoch, F.lit(seed))


def _bucket(place: Column) -> Column:
    """The leading bits of a place."""
    return F.shiftright(place, 64 - BUCKET_BITS)


def epoch_cuts(measured: DataFrame, granted: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """Per leaf its ``full`` epochs and where the next epoch ends.

    All buckets of the order below ``_cut_bucket`` fit, and of that one the
    places up to ``_cut_inside`` (null: none).  Tokens are summed by the
    leading bits of the order first; only the one bucket in which the budget
    ends is put in exact order.
    """
    leaf = (granted.withColumn("full", F.floor(F.col("grant") / F.greatest(F.col("supply"), F.lit(1))).cast("int"))
            .withColumn("rest", F.col("grant") - F.col("full") * F.col("supply")).drop("grant", "supply"))
    placed = (measured.join(lookup_table(leaf), levels)
              .withColumn("place", _order(F.col("content"), F.col("full"), seed))
              .groupBy(*levels, "rest", "place").agg(F.sum("tokens").alias("tokens"))
              .withColumn("bucket", _bucket(F.col("place"))))
    placed = reliable_checkpoint(placed)
    before = Window.partitionBy(*levels).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (placed.groupBy(*levels, "rest", "bucket").agg(F.sum("tokens").alias("_sum"))
               .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
               .where((F.col("_before") <= F.col("rest")) & (F.col("_before") + F.col("_sum") > F.col("rest")))
               .groupBy(*levels, "bucket").agg(F.first("_before").alias("_before")))
    upto = Window.partitionBy(*levels).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (placed.join(buckets, [*levels, "bucket"])
            .withColumn("_upto", F.col("_before") + F.sum("tokens").over(upto))
            .groupBy(*levels).agg(F.max(F.when(F.col("_upto") <= F.col("rest"), F.col("place"))).alias("_inside"),
                                  F.min("bucket").alias("_bucket")))
    return leaf.join(last, levels, "left").select(*levels, F.col("full").alias("_full"), F.col("_bucket").alias("_cut_bucket"),
                                                  F.col("_inside").alias("_cut_inside"))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], key: str = "doc_id",
        text: str = "text", budget: int | None = None, max_epochs: int = 4, seed: int = 0,
        epoch: str = "epoch") -> DataFrame:
    """The mixed documents: all columns of ``docs`` plus ``epoch`` (from 0), one row per repetition.

    ``levels`` names the tree's levels and their expressions over ``docs``; a
    null level value forms a node of its own (``unknown``).  Rows equal in key
    and text have the same place in every epoch and are taken together.
    Documents without words cost nothing and follow their place.  An existing
    column of that name is replaced; ``epoch`` gives it another name.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    node = dict(zip(names, (F.coalesce(c.cast("string"), F.lit("unknown")) for c in levels.values())))
    content = F.xxhash64(key, text)
    measured = reliable_checkpoint(docs.select(*(c.alias(n) for n, c in node.items()), content.alias("content"),
                                               token_count(F.col(text)).alias("tokens")))
    leaves = measured.groupBy(*names).agg(F.sum("tokens").alias("supply"))
    granted = reliable_checkpoint(leaf_budgets(leaves, names, weights, budget, max_epochs))
    cuts = reliable_checkpoint(epoch_cuts(measured, granted, names, seed))
    marked = docs.withColumns(node).join(lookup_table(cuts), names)
    place = _order(F.xxhash64(key, text), F.col("_full"), seed)
    extra = (_bucket(place) < F.col("_cut_bucket")) | (place <= F.col("_cut_inside"))
    # Documents without words fit into any budget, but not into more epochs.
    times = F.least(F.col("_full") + F.coalesce(extra.cast("int"), F.lit(0)), F.lit(max_epochs))
    columns = [c for c in docs.columns if c != epoch]
    return (marked.withColumn("_times", times).where(F.col("_times") > 0)
            .select(*columns, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias(epoch)))
