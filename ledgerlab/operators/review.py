"""Reviewer decisions and their application to scored 'Other' transactions.

The decision log is append-only: ``seq`` numbers the decisions on one
transaction and a higher ``seq`` replaces a lower one, whatever the clock
says.  A NULL label accepts the model's suggestion.  Re-sent rows are exact
copies of ``(tx_id, seq)``.

The review universe of a model run is the set of current lines labelled
exactly 'Other' that the run scored with usable logits.  A decision is valid
when it is on a universe transaction and its label is NULL or exactly one of
the run's labels; other decisions are quarantined, never applied.

All steps are joins and aggregations keyed on ``tx_id``, so Spark reuses one
hash partitioning of the transactions across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlab.constants import UNLABELLED

DECISION_COLUMNS = ("tx_id", "seq", "label", "reviewer_id", "decided_at")


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """One row per ``(tx_id, seq)``; re-sent copies collapse."""
    return decisions.select(*DECISION_COLUMNS).distinct()


def latest_decision(decisions: DataFrame) -> DataFrame:
    """Per transaction: the decision with the largest ``seq`` and the number of decisions."""
    latest = F.max_by(F.struct("seq", "label", "reviewer_id", "decided_at"), F.col("seq"))
    per_tx = distinct_decisions(decisions).groupBy("tx_id").agg(
        latest.alias("_d"), F.count(F.lit(1)).alias("decisions"))
    return per_tx.select("tx_id", "_d.seq", "_d.label", "_d.reviewer_id", "_d.decided_at",
                         F.col("decisions").cast("long"),
                         F.col("_d.label").isNull().alias("accepts_suggestion"))


def review_universe(current: DataFrame, suggestions: DataFrame, sentinel: str = UNLABELLED) -> DataFrame:
    """Current lines labelled exactly ``sentinel`` that have a suggestion of the run."""
    others = current.where(F.col("rule_based_label") == F.lit(sentinel))
    picked = suggestions.select("tx_id", "labels", "suggested_label", "score", "logits")
    return others.join(picked, "tx_id")


def valid_decisions(decisions: DataFrame, universe: DataFrame) -> DataFrame:
    """Decisions on universe transactions whose label is NULL or one of the run's labels."""
    scope = universe.select("tx_id", "labels")
    joined = distinct_decisions(decisions).join(scope, "tx_id")
    return joined.where(F.col("label").isNull() | F.array_contains("labels", F.col("label"))).drop("labels")


def decision_reasons(decisions: DataFrame, current: DataFrame, universe: DataFrame,
                     runs: DataFrame, run_id: int, sentinel: str = UNLABELLED) -> DataFrame:
    """Every distinct decision with the sorted list of reasons it cannot be applied for ``run_id``."""
    known = current.select("tx_id", F.col("rule_based_label").alias("_current_label"),
                           F.lit(True).alias("_known"))
    scored = universe.select("tx_id", F.lit(True).alias("_scored"))
    registry = runs.select("run_id", "labels")
    rows = (distinct_decisions(decisions).join(known, "tx_id", "left").join(scored, "tx_id", "left")
            .withColumn("run_id", F.lit(run_id).cast("long")).join(registry, "run_id", "left"))
    is_other = F.coalesce(F.col("_current_label") == F.lit(sentinel), F.lit(False))
    reasons = {
        "unknown_tx": F.col("_known").isNull(),
        "not_other": F.col("_known").isNotNull() & ~is_other,
        "no_suggestion": is_other & F.col("_scored").isNull(),
        "label_outside": F.col("label").isNotNull()
        & ~F.coalesce(F.array_contains("labels", F.col("label")), F.lit(False)),
    }
    listed = F.filter(F.array(*[F.when(reasons[r], F.lit(r)) for r in sorted(reasons)]), lambda x: x.isNotNull())
    return rows.select("tx_id", "seq", "label", listed.alias("reasons"))


def apply_decisions(universe: DataFrame, valid: DataFrame, sentinel: str = UNLABELLED) -> DataFrame:
    """Final label per universe transaction.

    The latest valid decision wins: its label, or the suggestion when its
    label is NULL.  Undecided transactions keep ``sentinel`` with source 'none'.
    """
    deciding = valid.groupBy("tx_id").agg(
        F.max_by(F.struct("label", "reviewer_id"), F.col("seq")).alias("_d"))
    joined = universe.join(deciding, "tx_id", "left")
    decided = F.col("_d").isNotNull()
    source = (F.when(~decided, F.lit("none"))
              .when(F.col("_d.label").isNull(), F.lit("suggestion"))
              .otherwise(F.lit("reviewer")))
    label = F.when(decided, F.coalesce(F.col("_d.label"), F.col("suggested_label"))).otherwise(F.lit(sentinel))
    return (joined.withColumn("label_string", label)
            .withColumn("source", source)
            .withColumn("decided", decided)
            .withColumn("reviewer_id", F.col("_d.reviewer_id"))
            .drop("_d"))


def merge_corrections(table: DataFrame, applied: DataFrame, sentinel: str | None = None) -> DataFrame:
    """Overwrite ``rule_based_label`` of decided transactions; every row is kept.

    With ``sentinel`` only lines of that label take a decision; ``applied`` may
    then hold scored transactions that the rules have labelled since.
    ``label_source`` is 'review' for overwritten rows and 'rule' otherwise.
    The result depends only on ``table``'s rule labels and the decisions, so
    merging twice gives the same table.
    """
    reviewed = (applied.where(F.col("decided"))
                .select("tx_id", F.col("label_string").alias("_reviewed_label")))
    merged = table.join(reviewed, "tx_id", "left")
    from_review = F.col("_reviewed_label").isNotNull()
    if sentinel is not None:
        from_review &= F.col("rule_based_label").eqNullSafe(F.lit(sentinel))
    return merged.withColumns({
        "rule_based_label": F.when(from_review, F.col("_reviewed_label")).otherwise(F.col("rule_based_label")),
        "label_source": F.when(from_review, F.lit("review")).otherwise(F.lit("rule"))}).drop("_reviewed_label")


def queue_page(queue: DataFrame, after_tx_id: int | None = None, size: int = 50) -> DataFrame:
    """One page of a review queue: the next ``size`` rows after ``after_tx_id`` in tx order.

    The page size is the point of this operator; Spark takes the first rows
    of each partition before merging, so a page never sorts the whole queue
    in one task.
    """
    rows = queue if after_tx_id is None else queue.where(F.col("tx_id") > F.lit(after_tx_id))
    return rows.orderBy("tx_id").limit(size)
