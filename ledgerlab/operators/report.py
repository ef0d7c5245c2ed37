"""The monthly category spend report and the aggregates built around it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlab.constants import REPORT_CATEGORIES
from ledgerlab.functions.dates import month_bucket
from ledgerlab.operators.pools import report_lines

MONEY = "decimal(28,2)"


def monthly_category_spend(current: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES,
                           extra_aggs: Sequence = ()) -> DataFrame:
    """Sum of amount and line count per (month, category).

    NULL amounts are skipped by the sum (an all-NULL group sums to NULL) but
    counted as transactions; refunds net off; a NULL date is its own month.
    The aggregation is partial before the shuffle, so only one row per group
    and partition crosses the network.
    """
    lines = report_lines(current, categories)
    return (lines.groupBy(month_bucket("tx_date").alias("timebucket"),
                          F.col("rule_based_label").alias("category"))
            .agg(F.sum("amount").cast(MONEY).alias("amount"),
                 F.count(F.lit(1)).alias("transactions"),
                 *extra_aggs))


def report_order():
    """Month descending, then category descending, NULLs last."""
    return [F.col("timebucket").desc_nulls_last(), F.col("category").desc_nulls_last()]


def category_series(report: DataFrame) -> DataFrame:
    """Per category, the (timebucket, amount) points newest first, NULL month last.

    A category's list holds one point per month it has lines in, so its size
    is bounded by the calendar, not by the number of lines.
    """
    points = F.array_sort(
        F.collect_list(F.struct("timebucket", "amount")),
        lambda a, b: F.when(a["timebucket"].isNull() & b["timebucket"].isNull(), F.lit(0))
        .when(a["timebucket"].isNull(), F.lit(1))
        .when(b["timebucket"].isNull(), F.lit(-1))
        .when(a["timebucket"] > b["timebucket"], F.lit(-1))
        .when(a["timebucket"] < b["timebucket"], F.lit(1))
        .otherwise(F.lit(0)))
    return (report.groupBy("category").agg(points.alias("points"))
            .withColumn("n_points", F.size("points").cast("int")))


def signed_sums(amount: str = "amount") -> list:
    """Spend (sum of negative amounts) and credits (sum of positive), 0 when none."""
    a = F.col(amount)
    return [
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0)).cast(MONEY).alias("spend"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).cast(MONEY).alias("credits"),
    ]
