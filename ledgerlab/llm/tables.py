"""Stored intermediate tables, and joins to tables that are small by nature but not by a fixed rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlab.session import run_token, work_dir

# Rows of a few numbers each: about 100 MB on every executor at most.
BROADCAST_ROWS = 2_000_000


def lookup_table(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows, and for a shuffled join otherwise.

    ``df`` should be stored or checkpointed: its rows are counted first.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df.hint("merge")


def store(df: DataFrame, name: str, level: int = 9) -> DataFrame:
    """Write ``df`` below the shared working folder, compressed, and return the stored rows.

    Like a checkpoint this cuts the lineage, at a fraction of the size.  A
    lower ``level`` of compression takes less time and more room.
    """
    path = f"{work_dir(df.sparkSession)}/{name}/{run_token()}"
    df.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": level}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
