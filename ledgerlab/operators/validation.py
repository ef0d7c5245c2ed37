"""Validation checks of feed lines and the per-load quality counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.constants import KNOWN_LABELS, LATE_AFTER_DAYS
from ledgerlab.functions.dates import lag_days

# Java regex class of the characters Python's str.isspace() treats as white space.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"

# Check codes, in the sorted order in which a line's reasons are listed.
LINE_CHECKS = ("blank_description", "nonstandard_label", "null_amount", "null_label", "null_tx_date")


def line_checks(known_labels: Sequence[str] = KNOWN_LABELS) -> dict[str, Column]:
    """Boolean column per check code; true means the line fails the check."""
    label = F.col("rule_based_label")
    return {
        "null_tx_date": F.col("tx_date").isNull(),
        "null_amount": F.col("amount").isNull(),
        "blank_description": F.col("description").isNull()
        | F.col("description").rlike("^" + WHITE_SPACE + "*$"),
        "null_label": label.isNull(),
        "nonstandard_label": label.isNotNull() & ~label.isin(list(known_labels)),
    }


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Posted more than ``days`` days after the transaction date; NULL dates are not late."""
    return F.coalesce(lag_days() > F.lit(days), F.lit(False))


def failed_reasons(known_labels: Sequence[str] = KNOWN_LABELS) -> Column:
    """Sorted array of the codes of the failed checks (empty when the line is clean)."""
    checks = line_checks(known_labels)
    flagged = [F.when(checks[code], F.lit(code)) for code in sorted(checks)]
    return F.filter(F.array(*flagged), lambda c: c.isNotNull())


def invalid_lines(lines: DataFrame, known_labels: Sequence[str] = KNOWN_LABELS) -> DataFrame:
    """One row per distinct failing ``(tx_id, load_id)`` with its reasons and copy count.

    Copies of a line are identical, so counting them per ``(tx_id, load_id)``
    is a plain aggregation with map-side combining; the reasons are computed
    from any one copy.
    """
    checks = line_checks(known_labels)
    any_failed = None
    for c in checks.values():
        any_failed = c if any_failed is None else (any_failed | c)
    failing = lines.where(any_failed)
    grouped = failing.groupBy("tx_id", "load_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(F.struct("tx_date", "amount", "description", "rule_based_label")).alias("_l"))
    return grouped.select("tx_id", "load_id", "_l.*", "copies").select(
        "tx_id", "load_id", failed_reasons(known_labels).alias("reasons"), F.col("copies").cast("long"))


def load_quality(lines: DataFrame, known_labels: Sequence[str] = KNOWN_LABELS,
                 late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per ``load_id``: line count, distinct whole lines and failures per check.

    Every line counts, copies included.  ``distinct_lines`` counts distinct
    ``(tx_id, load_id)`` pairs, which is the same as distinct whole lines since
    lines that agree on those two columns are identical.
    """
    checks = line_checks(known_labels)
    counts = [F.count_if(checks[c]).alias(c) for c in
              ("null_tx_date", "null_amount", "null_label", "blank_description", "nonstandard_label")]
    return lines.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("tx_id").alias("distinct_lines"),
        *counts,
        F.count_if(is_late(late_after_days)).alias("late_lines"),
    ).select("load_id", *[F.col(c).cast("long") for c in
                          ("lines", "distinct_lines", "null_tx_date", "null_amount", "null_label",
                           "blank_description", "nonstandard_label", "late_lines")])
