"""Seeded shuffle and exact-size train/test split.

The shuffle order is the lower-case hex MD5 of ``'<seed>:<tx_id>'``, ties
broken by ``tx_id``, so the order depends only on the seed and the keys, never
on partitioning or input order.  The first ``ceil(test_size * n)`` positions
form the test split; the product is taken in exact decimal arithmetic, so a
10% split of 30 rows has 3 test rows, not 4.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlab.constants import DEFAULT_SEED, DEFAULT_TEST_SIZE
from ledgerlab.operators.ranking import global_position
from ledgerlab.session import reliable_checkpoint


def shuffle_key(seed: int = DEFAULT_SEED, key: str = "tx_id") -> Column:
    """Lower-case hex MD5 of ``seed:key`` (both in decimal)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def holdout_size(n: int, test_size: float = DEFAULT_TEST_SIZE) -> int:
    """``ceil(test_size * n)`` computed without binary floating point error."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    return math.ceil(Decimal(repr(test_size)) * n)


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, key: str = "tx_id") -> DataFrame:
    """Add ``position``: the row's 1-based place in the seeded shuffle."""
    keyed = df.withColumn("_shuffle", shuffle_key(seed, key))
    return global_position(keyed, [F.col("_shuffle"), F.col(key)]).drop("_shuffle")


def train_test_split(df: DataFrame, seed: int = DEFAULT_SEED,
                     test_size: float = DEFAULT_TEST_SIZE, key: str = "tx_id") -> DataFrame:
    """Add ``position`` and ``split`` ('test' for the first ceil(test_size*n) positions)."""
    shuffled = shuffle_rows(df, seed, key)
    n_test = holdout_size(shuffled.count(), test_size)
    return shuffled.withColumn(
        "split", F.when(F.col("position") <= F.lit(n_test), F.lit("test")).otherwise(F.lit("train")))


def group_split(df: DataFrame, group: str, seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Add ``split`` so that all rows with an equal ``group`` (never NULL) are on one side.

    Groups are ordered by the MD5 of ``seed:group`` and taken into the test
    split while those before them hold fewer than ``ceil(test_size * n)``
    rows.  The last group taken is found from row counts per hash prefix and
    then within one prefix; every row is compared with it, so no row moves.
    """
    groups = reliable_checkpoint(df.groupBy(F.col(group).alias("name")).agg(F.count(F.lit(1)).alias("rows")).select(
        shuffle_key(seed, "name").alias("hash"), "name", "rows").withColumn("prefix", F.substring("hash", 1, 4)))

    def last_taken(rows: DataFrame, order: list[str], taken: int):
        before = F.sum("rows").over(Window.orderBy(*order)) - F.col("rows") + taken
        return rows.withColumn("before", before).where(F.col("before") < wanted).orderBy(
            *(F.desc(c) for c in order)).first()

    wanted = holdout_size(groups.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0], test_size)
    prefix = last_taken(groups.groupBy("prefix").agg(F.sum("rows").alias("rows")), ["prefix"], 0)
    if prefix is None:
        return df.withColumn("split", F.lit("train"))
    last = last_taken(groups.where(F.col("prefix") == prefix.prefix), ["hash", "name"], prefix.before)
    own = shuffle_key(seed, group)
    in_test = (own < last.hash) | ((own == last.hash) & (F.col(group) <= last.name))
    return df.withColumn("split", F.when(in_test, F.lit("test")).otherwise(F.lit("train")))
