"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<root>/batch=<id>/attempt=<token>``.
A batch re-run after a failure (same id, same input, as the stream's
checkpoint guarantees) writes a new attempt, and readers take only the
newest complete attempt of each batch, so a replayed batch is never counted
twice and a half-written one is never read.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlab.sources.datasets import filesystem, latest_attempt, new_attempt, save_dataset

BATCH_PREFIX = "batch="


def batch_root(root: str, batch_id: int) -> str:
    """Folder holding the attempts of one micro-batch."""
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by=()) -> str:
    """Write a micro-batch's rows as a new attempt of that batch; return its folder."""
    path = new_attempt(batch_root(root, batch_id))
    save_dataset(df, path, partition_by)
    return path


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the stored batches (complete or not), ascending."""
    fs, jpath = filesystem(spark, root)
    if not fs.exists(jpath):
        return []
    return sorted(int(st.getPath().getName()[len(BATCH_PREFIX):]) for st in fs.listStatus(jpath)
                  if st.isDirectory() and st.getPath().getName().startswith(BATCH_PREFIX))


def batch_paths(spark: SparkSession, root: str, before: int | None = None, after: int | None = None) -> list[str]:
    """Newest complete attempt of every stored batch with ``after < id < before``."""
    found = []
    for batch_id in batch_ids(spark, root):
        if (before is not None and batch_id >= before) or (after is not None and batch_id <= after):
            continue
        attempt = latest_attempt(spark, batch_root(root, batch_id))
        if attempt is not None:
            found.append(attempt)
    return found


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                 after: int | None = None) -> DataFrame:
    """Stored batches as one DataFrame (empty with ``schema`` when there are none)."""
    paths = batch_paths(spark, root, before, after)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Newest complete attempt of the highest stored batch id (below ``before``).

    A job that writes every batch finds its previous output at ``before - 1``
    directly; the folder is listed only when that batch is missing.
    """
    if before is not None and before > 0:
        found = latest_attempt(spark, batch_root(root, before - 1))
        if found is not None:
            return found
    paths = batch_paths(spark, root, before)
    return paths[-1] if paths else None


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
