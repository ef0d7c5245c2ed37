"""Right-padding of id arrays to a common width per group, with attention masks.

The width of a group is the longest array in it, computed by an aggregation
(one row per group), so it never depends on how rows are batched or
partitioned.  The per-group widths are stored, and Spark broadcasts them while
they are small.

Padding can multiply the size of a row many times (a short text padded to
512 ids), after the partition count was chosen for the unpadded rows.  The
rows are therefore redistributed first into enough partitions for the padded
size (about ``target_partition_bytes`` each).  Callers that compute the ids
with an expensive function should checkpoint them first, so the widths and
the padded rows come from one computation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlab.functions.wordpiece import attention_mask, pad_to
from ledgerlab.operators.ranking import global_position
from ledgerlab.sources.datasets import sized


# Bytes per padded array element: one int id plus one int mask value.
PADDED_ELEMENT_BYTES = 8


def pad_sequences(df: DataFrame, ids: str = "input_ids", by: Sequence[str] = (), pad_id: int = 0,
                  mask: str = "attention_mask", target_partition_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Replace ``ids`` by its padded form and add ``mask`` (1 real, 0 padding)."""
    stats = df.groupBy(*by).agg(F.max(F.size(ids)).alias("_width"), F.count(F.lit(1)).alias("_rows"))
    spark = df.sparkSession
    padded_bytes = stats.agg(F.sum(F.col("_width") * F.col("_rows"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism,
                math.ceil(padded_bytes * PADDED_ELEMENT_BYTES / target_partition_bytes))
    spread = df.repartition(parts)
    if not by:
        padded = spread
        width = F.lit(stats.first()["_width"] or 0)
    else:
        padded = spread.join(sized(stats.select(*by, "_width")), list(by))
        width = F.col("_width")
    columns = [c for c in df.columns if c != ids]
    out = padded.select(*columns, pad_to(ids, width, pad_id).alias(ids), attention_mask(ids, width).alias(mask))
    return out.select(*df.columns, mask)


def length_batches(df: DataFrame, batch_size: int = 16, by: str = "split", ids: str = "input_ids", key: str = "tx_id",
                   pad_id: int = 0, mask: str = "attention_mask") -> DataFrame:
    """``df`` in batches of similar length: adds ``batch`` (from 0 in each ``by``) and ``mask``, and pads ``ids``.

    Rows are ranked by length, then key; each batch is padded only to its own
    longest row, which is the least padding that batches of this size allow.
    """
    ranked = global_position(df.withColumn("_size", F.size(ids)), [F.col(by), F.col("_size"), F.col(key)], "_place")
    first = ranked.groupBy(by).agg(F.min("_place").alias("_first"))  # one row per split
    batch = F.floor((F.col("_place") - F.col("_first")) / batch_size).cast("long")
    dealt = ranked.join(F.broadcast(first), by).withColumn("batch", batch)
    width = F.max("_size").over(Window.partitionBy(by, "batch"))
    return dealt.withColumn("_width", width).withColumns({
        ids: pad_to(ids, "_width", pad_id), mask: attention_mask(ids, "_width")}).select(*df.columns, "batch", mask)
