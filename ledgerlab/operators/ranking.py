"""Global 1-based positions without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single
partition.  ``global_position`` instead range-partitions on the full sort key,
sorts each partition, counts the partitions, and adds each partition's offset
(a table with one row per partition, broadcast) to the row's index inside its
partition.  The sort key must be unique (end it with a key column); then even a
heavily repeated leading value is spread over several range partitions.

The indexed rows are checkpointed before offsets are computed, so a lost
executor cannot recompute a partition with a different range split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlab.session import reliable_checkpoint


def bounded_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Positions through one window; only for inputs bounded by design (a report's groups)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


# Rows sorted by one task; what follows the ranking, such as tokenizing, is dealt in the same shares.
ROWS_PER_PARTITION = 250_000


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row under ``order`` (a unique key).

    The rows are stored first: range partitioning reads them twice, and their
    number sets the number of partitions.
    """
    df = reliable_checkpoint(df)
    n_parts = partitions or max(df.sparkSession.sparkContext.defaultParallelism,
                                math.ceil(df.count() / ROWS_PER_PARTITION))
    indexed = reliable_checkpoint(df.repartitionByRange(n_parts, *order)
                                  .sortWithinPartitions(*order)
                                  .withColumn("_part", F.spark_partition_id())
                                  .withColumn("_index", F.monotonically_increasing_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (indexed.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("_index").alias("_first"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .select("_part", "_first", "_offset"))
    ranked = indexed.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(name, (F.col("_offset") + F.col("_index") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_index", "_first", "_offset"))
