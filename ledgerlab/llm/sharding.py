"""Rendezvous hashing of records over weighted shards.

Each record draws one keyed random number per shard and goes to the shard
whose weighted draw is the highest.  A shard's draw depends on the record's
key and the shard alone, so adding a shard moves only the records that the new
shard wins, and removing one moves only the records it held.

The assignment is an expression over the key: no shuffle, and no state to keep
between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlab.session import reliable_checkpoint

# Rows numbered by one window task; more rows in a shard mean more blocks.
BLOCK_ROWS = 250_000


def draw(key: Column, shard: Column, weight: Column) -> Column:
    """The key's weighted draw for a shard: the highest of all shards wins.

    With ``u`` uniform in (0, 1), ``-weight / ln(u)`` is highest for a shard
    with probability proportional to its weight.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(2**53)
    return -weight / F.ln(uniform)


def best_draw(key: Column, weights: Sequence[float]) -> Column:
    """``struct(draw, shard)`` of the winning shard; of equal draws the higher shard wins."""
    draws = F.transform(F.array(*(F.lit(float(w)) for w in weights)),
                        lambda w, i: F.struct(draw(key, i, w).alias("draw"), i.alias("shard")))
    return F.array_max(draws)


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Add ``shard`` (0 to ``len(weights) - 1``) and ``grown_shard``, the shard once one more of ``new_weight`` exists.

    Records with equal keys share a shard; so do all records with a null key.
    Columns named ``shard`` or ``grown_shard`` are replaced.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    n = len(weights)
    best = df.withColumn("grown_shard", best_draw(F.col(key), weights)).withColumn(
        "shard", F.col("grown_shard.shard").cast("int"))
    newcomer = draw(F.col(key), F.lit(n), F.lit(float(new_weight)))
    return best.withColumn("grown_shard", F.when(newcomer >= F.col("grown_shard.draw"), n)
                           .otherwise(F.col("shard")).cast("int"))


def add_slots(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: each row's gapless position in its ``shard``, from 0.

    Rows are numbered by ``order`` inside hash blocks of bounded size, and
    blocks follow each other.  Equal rows are counted before they are shuffled
    and unfolded again after numbering, so no repeated row fills one task.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    kinds = reliable_checkpoint(counted)
    blocks = max(1, -(-kinds.count() // BLOCK_ROWS))
    kinds = kinds.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))

    # One row per shard and block: the first slot of the block.
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (kinds.groupBy("shard", "_block").agg(F.sum("_copies").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    within = (Window.partitionBy("shard", "_block").orderBy(*order, *(c for c in columns if c not in order))
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = (kinds.withColumn("_offset", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
                .join(starts, ["shard", "_block"]))
    first = F.col("_start") + F.col("_offset")
    return numbered.select(*columns, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias("slot"))
