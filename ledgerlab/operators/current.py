"""Current version of each transaction.

Feeds re-deliver lines (exact copies) and restate transactions in later loads.
The current line of a transaction is its line with the largest ``load_id``;
lines that agree on ``(tx_id, load_id)`` are identical, so the choice is unique.

The plan is one aggregation keyed on ``tx_id``: ``max_by`` over a struct of the
needed columns.  Partial aggregation runs before the shuffle, so a transaction
delivered many times (or a feed that re-sends a whole load) is collapsed on the
map side and never lands in one task as a hot key.  Callers name the columns
they need so the scan reads only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "tx_id"
VERSION = "load_id"

# Columns of these types alone are aggregated by hash; any other makes Spark sort all lines by key first.
FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def current_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``tx_id``: the columns of its line with the largest ``load_id``."""
    wanted = [c for c in (columns or lines.columns) if c != KEY]
    if all(isinstance(lines.schema[c].dataType, FIXED_WIDTH) for c in wanted):
        # All columns follow the same comparison, so they come from the same line.
        return lines.groupBy(KEY).agg(F.max(VERSION).alias("_version"), *(
            F.max_by(c, VERSION).alias(c) for c in wanted)).drop("_version")
    carried = list(dict.fromkeys([VERSION, *wanted]))
    latest = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(VERSION))
    return (lines.groupBy(KEY)
            .agg(latest.alias("_latest"))
            .select(KEY, *[F.col("_latest." + c).alias(c) for c in wanted]))


def current_with_history(lines: DataFrame) -> DataFrame:
    """Current lines plus ``versions`` (distinct load ids) and ``lines`` (all copies).

    The copies of one ``(tx_id, load_id)`` are first counted together, which
    collapses re-deliveries map-side, then one row per transaction is built.
    """
    rest = [c for c in lines.columns if c not in (KEY, VERSION)]
    per_version = (lines.groupBy(KEY, VERSION)
                   .agg(F.count(F.lit(1)).alias("_copies"),
                        F.any_value(F.struct(*rest)).alias("_row")))
    latest = F.max_by(F.struct(F.col(VERSION), F.col("_row")), F.col(VERSION))
    per_tx = (per_version.groupBy(KEY)
              .agg(latest.alias("_latest"),
                   F.count(F.lit(1)).alias("versions"),
                   F.sum("_copies").alias("lines")))
    return per_tx.select(
        KEY,
        F.col("_latest." + VERSION).alias(VERSION),
        *[F.col("_latest._row." + c).alias(c) for c in rest],
        F.col("versions").cast("long"),
        F.col("lines").cast("long"),
    )
