"""Review jobs: decision log resolution, review queues and merging corrections.

A model run (``run_id``) scored the 'Other' lines; reviewers accept or
overwrite its suggestions in ``label_decisions``.  These jobs resolve the log,
apply it, quarantine what cannot be applied and merge the result back into
the transaction table so later reports and training see it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.constants import DEFAULT_RUN_ID, DEFAULT_SEED, REPORT_CATEGORIES, UNLABELLED
from ledgerlab.functions.dates import month_bucket
from ledgerlab.functions.scores import second_probability
from ledgerlab.functions.wordpiece import WordPiece, load_vocabulary
from ledgerlab.operators.current import current_lines
from ledgerlab.operators.pools import reviewed_rows
from ledgerlab.operators.ranking import bounded_position, global_position
from ledgerlab.operators.report import monthly_category_spend, report_order
from ledgerlab.operators.review import (
    apply_decisions,
    queue_page,
    decision_reasons,
    distinct_decisions,
    latest_decision,
    merge_corrections,
    review_universe,
    valid_decisions,
)
from ledgerlab.operators.sampling import shuffle_key
from ledgerlab.operators.scoring import run_suggestions
from ledgerlab.session import work_dir
from ledgerlab.sources.buckets import BucketTable, buckets_for
from ledgerlab.sources.datasets import job_table, location_key
from ledgerlab.sources.runs import read_run
from ledgerlab.sources.tables import (
    LEDGER_LINES,
    read_label_decisions,
    read_ledger_lines,
    read_wordpiece_vocab,
    table_path,
)


@dataclass
class ReviewInputs:
    """The tables one review of a model run works on."""

    current: DataFrame
    runs: DataFrame
    decisions: DataFrame
    universe: DataFrame
    valid: DataFrame


def review_inputs(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                  current: DataFrame | None = None,
                  columns: tuple[str, ...] = ("description", "rule_based_label")) -> ReviewInputs:
    """Current lines, the run's review universe and its valid decisions.

    Only ``columns`` of the current lines are read unless ``current`` is given.
    """
    if current is None:
        current = current_lines(read_ledger_lines(spark, data_dir), columns)
    runs, outputs = read_run(spark, data_dir, run_id)
    suggestions = run_suggestions(outputs, runs, run_id)
    universe = review_universe(current, suggestions)
    decisions = read_label_decisions(spark, data_dir)
    return ReviewInputs(current, runs, decisions, universe, valid_decisions(decisions, universe))


APPLIED_COLUMNS = ("tx_id", "text", "suggested_label", "score", "label_string", "source", "decided")


def applied_reviews(inputs: ReviewInputs) -> DataFrame:
    """Universe rows with the applied decision; the description is renamed ``text``."""
    return apply_decisions(inputs.universe, inputs.valid).withColumnRenamed("description", "text")


def latest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest decision per transaction (largest seq), NULL label meaning 'accept'."""
    return latest_decision(read_label_decisions(spark, data_dir))


def decision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose reviewers chose two or more different labels over time.

    The label set per transaction is bounded by the number of distinct labels.
    """
    rows = distinct_decisions(read_label_decisions(spark, data_dir))
    per_tx = rows.groupBy("tx_id").agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count(F.lit(1)).alias("decisions"),
        F.max_by(F.struct("label"), F.col("seq")).alias("_final"),
        F.count_distinct("reviewer_id").alias("reviewers"))
    return (per_tx.where(F.size("labels") >= 2)
            .select("tx_id", "labels", F.col("decisions").cast("long"), F.col("_final.label").alias("final_label"),
                    F.col("reviewers").cast("long")))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions, accepted suggestions and distinct transactions per reviewer and day."""
    rows = distinct_decisions(read_label_decisions(spark, data_dir))
    out = rows.groupBy("reviewer_id", F.to_date("decided_at").alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("label").isNull()).alias("accepts"),
        F.count_distinct("tx_id").alias("distinct_tx"))
    return out.select("reviewer_id", "day", "decisions", F.col("accepts").cast("long"),
                      F.col("distinct_tx").cast("long"),
                      (F.col("accepts") / F.col("decisions")).cast("double").alias("accept_share"))


def invalid_decisions(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                      output_root: str | None = None) -> DataFrame:
    """Decisions that cannot be applied for the run, with reasons (written as a quarantine)."""
    inputs = review_inputs(spark, data_dir, run_id, columns=("rule_based_label",))
    reasons = decision_reasons(inputs.decisions, inputs.current, inputs.universe, inputs.runs, run_id)
    return job_table(spark, "invalid_decisions", reasons.where(F.size("reasons") > 0), root=output_root)


def review_session_apply(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                         output_root: str | None = None) -> DataFrame:
    """Apply the decision log to the run's scored 'Other' transactions.

    Invalid decisions go to a quarantine table; the relabelled rows (label no
    longer 'Other') are written as a dataset; all universe rows are returned.
    """
    # The current lines are stored once and read by both outputs, and the stored
    # review rows are the universe, so the quarantine recomputes neither.
    current = job_table(spark, "review_current_lines",
                        current_lines(read_ledger_lines(spark, data_dir), ("description", "rule_based_label")))
    inputs = review_inputs(spark, data_dir, run_id, current=current)
    applied = job_table(spark, "review_session", applied_reviews(inputs).select(*APPLIED_COLUMNS),
                        root=output_root)
    reasons = decision_reasons(inputs.decisions, current, applied, inputs.runs, run_id)
    job_table(spark, "invalid_decisions", reasons.where(F.size("reasons") > 0))
    job_table(spark, "reviewed_rows", reviewed_rows(applied))
    return applied


def pending_reviews(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Scored 'Other' transactions of the run without a valid decision (tx_id, description, suggestion)."""
    inputs = review_inputs(spark, data_dir, run_id)
    return inputs.universe.join(inputs.valid.select("tx_id").distinct(), "tx_id", "left_anti")


def _queue_rows(spark: SparkSession, data_dir: str, ranked: DataFrame) -> DataFrame:
    wp = WordPiece(spark, load_vocabulary(read_wordpiece_vocab(spark, data_dir)))
    return ranked.select("position", "tx_id", F.col("description").alias("text"),
                         wp.tokens("description").pieces.alias("pieces"), "suggested_label", "score")


def review_queue(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Pending review queue: scored 'Other' transactions without a valid decision, in tx order.

    Rows are ranked before their texts are split into pieces, since ranking reads its input twice.
    """
    pending = pending_reviews(spark, data_dir, run_id).select("tx_id", "description", "suggested_label", "score")
    return _queue_rows(spark, data_dir, global_position(pending, [F.col("tx_id")]))


def review_queue_page(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                      after_tx_id: int | None = None, size: int = 50) -> DataFrame:
    """One page of the pending review queue: the next ``size`` rows after ``after_tx_id``.

    Rows carry their queue ``position`` as in :func:`review_queue`, without
    ranking the whole queue: the offset is a count of the pending rows before
    the page, and only the page's rows are tokenized.
    """
    pending = pending_reviews(spark, data_dir, run_id).select("tx_id", "description", "suggested_label",
                                                               "score")
    page = queue_page(pending, after_tx_id, size)
    before = 0 if after_tx_id is None else pending.where(F.col("tx_id") <= F.lit(after_tx_id)).count()
    ranked = page.withColumn("position", (F.row_number().over(Window.orderBy("tx_id")) + before).cast("long"))
    return _queue_rows(spark, data_dir, ranked)


def low_confidence_queue(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                         threshold: float = 0.5) -> DataFrame:
    """The run's 'Other' suggestions below ``threshold``, least certain first."""
    inputs = review_inputs(spark, data_dir, run_id, columns=("rule_based_label",))
    unsure = (inputs.universe.where(F.col("score") < F.lit(threshold))
              .select("tx_id", "suggested_label", "score",
                      (F.col("score") - second_probability("logits")).alias("margin")))
    return global_position(unsure, [F.col("score"), F.col("tx_id")]).select(
        "position", "tx_id", "suggested_label", "score", "margin")


def scored_reviews(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Every transaction the run scored, with the decision on it; needs no transaction lines.

    Decisions count only for lines still labelled 'Other', which the caller
    checks where it has the lines at hand.
    """
    runs, outputs = read_run(spark, data_dir, run_id)
    suggestions = run_suggestions(outputs, runs, run_id)
    valid = valid_decisions(read_label_decisions(spark, data_dir), suggestions)
    return apply_decisions(suggestions.select("tx_id", "suggested_label"), valid)


def corrected_transactions(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                           columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current transactions (or some of their columns) with reviewed labels merged in, from one pass over the lines."""
    current = current_lines(read_ledger_lines(spark, data_dir), columns)
    return merge_corrections(current, scored_reviews(spark, data_dir, run_id), UNLABELLED)


def corrected_table(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                    root: str | None = None) -> BucketTable:
    """The stored transaction table that reviewed labels are merged into."""
    root = root or f"{work_dir(spark)}/tables/transactions_corrected-{location_key(data_dir)}-{run_id}"
    schema = T.StructType([*LEDGER_LINES.fields, T.StructField("label_source", T.StringType())])
    return BucketTable(spark, root, schema, buckets_for(spark, table_path(data_dir, "ledger_lines")))


def corrections_writeback_merge(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                                output_root: str | None = None) -> DataFrame:
    """Merge reviewed labels into the stored transaction table and return its rows.

    Only buckets with a changed transaction are written: none when lines and
    decisions are those of the last merge.
    """
    table = corrected_table(spark, data_dir, run_id, output_root)
    table.replace(corrected_transactions(spark, data_dir, run_id))
    return table.read()


def report_with_corrections(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """The monthly category report over the corrected transactions, with reviewed line counts."""
    merged = corrected_transactions(spark, data_dir, run_id, ("tx_date", "amount", "rule_based_label"))
    report = monthly_category_spend(
        merged, REPORT_CATEGORIES,
        extra_aggs=[F.count_if(F.col("label_source") == "review").alias("reviewed")])
    return bounded_position(report, report_order()).select(
        "timebucket", "category", "amount", "transactions", F.col("reviewed").cast("long"), "position")


def relabel_yield_by_month(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Per month: 'Other' lines, how many were scored, decided, relabelled by a reviewer, pending."""
    current = current_lines(read_ledger_lines(spark, data_dir), ("tx_date", "rule_based_label"))
    applied = scored_reviews(spark, data_dir, run_id).select("tx_id", "decided", "source", F.lit(True).alias("_scored"))
    others = current.where(F.col("rule_based_label") == UNLABELLED).join(applied, "tx_id", "left")
    out = others.groupBy(month_bucket().alias("timebucket")).agg(
        F.count(F.lit(1)).alias("other_lines"),
        F.count_if(F.col("_scored").isNotNull()).alias("scored"),
        F.count_if(F.coalesce(F.col("decided"), F.lit(False))).alias("decided"),
        F.count_if(F.col("source") == "reviewer").alias("by_reviewer"))
    return out.select("timebucket", "other_lines", F.col("scored").cast("long"), F.col("decided").cast("long"),
                      F.col("by_reviewer").cast("long"), (F.col("scored") - F.col("decided")).cast("long")
                      .alias("pending"))


def suggestion_acceptance_rate(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Per suggested label: decided rows, how many kept the suggestion, and the keep share."""
    applied = applied_reviews(review_inputs(spark, data_dir, run_id, columns=("rule_based_label",))).where(
        F.col("decided"))
    out = applied.groupBy("suggested_label").agg(
        F.count(F.lit(1)).alias("decided"),
        F.count_if(F.col("label_string") == F.col("suggested_label")).alias("kept"))
    return out.select("suggested_label", "decided", F.col("kept").cast("long"),
                      (F.col("decided") - F.col("kept")).cast("long").alias("changed"),
                      (F.col("kept") / F.col("decided")).cast("double").alias("keep_share"))


def review_audit_sample(spark: SparkSession, data_dir: str, run_id: int = DEFAULT_RUN_ID,
                        per_reviewer: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample of up to ``per_reviewer`` decided transactions per reviewer.

    The per-reviewer limit is a ``row_number`` filter that Spark applies as a
    partial top-k before the shuffle, so a very active reviewer costs no more
    than ``per_reviewer`` rows per partition.
    """
    applied = applied_reviews(review_inputs(spark, data_dir, run_id, columns=("rule_based_label",))).where(
        F.col("decided"))
    order = Window.partitionBy("reviewer_id").orderBy(shuffle_key(seed), F.col("tx_id"))
    ranked = applied.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_reviewer)
    return ranked.select("reviewer_id", F.col("rank").cast("int"), "tx_id", "label_string", "suggested_label",
                         "source")
