"""Structured Streaming jobs over the transaction feed and the decision log.

Sources are folders (or files) of Parquet that a feed keeps adding to; each
job reads them with ``readStream`` and the declared schema, runs until it has
caught up (``availableNow``), and returns its stored result.  The stream's
checkpoint records which input each micro-batch took, and every batch writes
an attempt folder keyed by its id (see :mod:`ledgerlab.streaming.batches`), so
a restart neither loses nor double counts rows and running a job again only
processes new input.

* ``current_table_upsert``: each batch is merged into the stored table, of
  which only the buckets it touches are written.
* ``streaming_monthly_spend``: keeps what each transaction's current version
  counts for; a newer version takes the old contribution back and adds its own,
  and each batch folds these changes into the stored report.
* ``streaming_load_quality``: per batch, lines are counted per (load, tx) with
  their check results; quarantined lines are written as they arrive.
* ``streaming_decision_apply``: valid decisions of each batch are stored; the
  latest valid decision per transaction wins whatever the arrival order.
* ``streaming_suggestions``: the newest line of each transaction in a batch is
  scored when it is 'Other'; a newer non-'Other' version retracts it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.constants import DEFAULT_RUN_ID, REPORT_CATEGORIES, UNLABELLED
from ledgerlab.functions.dates import month_bucket
from ledgerlab.operators.classifier import epoch_checkpoint
from ledgerlab.operators.current import current_lines
from ledgerlab.operators.review import apply_decisions, decision_reasons, valid_decisions
from ledgerlab.operators.validation import invalid_lines, is_late, line_checks
from ledgerlab.session import reliable_checkpoint, work_dir
from ledgerlab.sources.buckets import BucketTable, buckets_for
from ledgerlab.sources.datasets import job_table, location_key
from ledgerlab.sources.tables import LABEL_DECISIONS, LEDGER_LINES, check_schema
from ledgerlab.streaming.batches import (
    latest_batch,
    read_batches,
    run_until_caught_up,
    write_batch,
)


# Feed files taken into one batch: enough to keep a cluster busy, few enough to restart cheaply.
FILES_PER_BATCH = 1000
# Lines of which one task tells the distinct ones.
LINES_PER_TASK = 250_000


def stream_root(spark: SparkSession, job: str, source: str, *schemas: T.StructType) -> str:
    """Folder of a streaming job's checkpoint and outputs, keyed by its source.

    The schemas of the job's state and stored outputs are part of the key, so
    a changed layout starts a fresh stream instead of failing to restore an
    old checkpoint.
    """
    key = location_key(source)
    layout = hashlib.sha1("".join(sc.json() for sc in schemas).encode()).hexdigest()[:6]
    return f"{work_dir(spark)}/streams/{job}-{key}-{layout}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int) -> DataFrame:
    """Stream a Parquet folder with its declared schema (checked against the stored files)."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def _checkpointed(stream: DataFrame, root: str, handler):
    return (stream.writeStream.foreachBatch(handler).outputMode("append")
            .option("checkpointLocation", root + "/checkpoint"))


# -- current table ---------------------------------------------------------------------------

def current_table_upsert(spark: SparkSession, feed_path: str, root: str | None = None,
                         max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Merge each feed batch into the stored current transaction table; return the table.

    A line replaces the stored row of its transaction only if its ``load_id``
    is larger, so repeated lines, batches and late older versions change nothing.
    """
    root = root or stream_root(spark, "current_table", feed_path, LEDGER_LINES)
    table = BucketTable(spark, root + "/table", LEDGER_LINES, buckets_for(spark, feed_path))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if table.batch is None or batch_id > table.batch:
            table.upsert(table.newer_rows(batch), batch_id)

    run_until_caught_up(_checkpointed(read_stream(spark, feed_path, LEDGER_LINES, max_files_per_trigger),
                                      root, upsert))
    return table.read()


# -- monthly report with retractions -----------------------------------------------------------

# What the current version of a transaction counts for in the report.
REPORTED_VERSION = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("timebucket", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

REPORT_STATE = T.StructType([
    T.StructField("timebucket", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 2)),
    T.StructField("amounts", T.LongType()),
    T.StructField("transactions", T.LongType()),
])


def report_changes(newer: DataFrame) -> DataFrame:
    """What new versions of transactions (``new``, ``old`` structs) change in the report, per month and category.

    The old version's contribution is taken back and the new one's added;
    ``amounts`` counts the lines that have an amount.
    """
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")),
                    F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")))
    counted = newer.select(F.inline(sides)).select("sign", "version.*").where(F.col("category").isNotNull())
    return counted.groupBy("timebucket", "category").agg(
        F.coalesce(F.sum(F.col("sign") * F.col("amount")), F.lit(0)).cast("decimal(38,2)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))), F.lit(0)).cast("long").alias("amounts"),
        F.sum("sign").cast("long").alias("transactions"))


def streaming_monthly_spend(spark: SparkSession, feed_path: str, root: str | None = None,
                            categories: Sequence[str] = REPORT_CATEGORIES,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the monthly category report current as feed lines stream in.

    Each batch is joined with the stored versions of its transactions; what
    changes is added to the report of the batch before, a few rows per month.
    """
    root = root or stream_root(spark, "monthly_spend", feed_path, REPORTED_VERSION, REPORT_STATE)
    versions = BucketTable(spark, root + "/versions", REPORTED_VERSION, buckets_for(spark, feed_path))
    label = F.col("rule_based_label")

    def report(before: int | None = None) -> DataFrame:
        found = latest_batch(spark, root + "/report", before)
        return spark.read.schema(REPORT_STATE).parquet(found) if found else spark.createDataFrame([], REPORT_STATE)

    def fold(batch: DataFrame, batch_id: int) -> None:
        # The versions are stored last: a batch they include has its report, any other one is done again.
        if versions.batch is not None and batch_id <= versions.batch:
            return
        newer = versions.newer(batch.select(
            "tx_id", "load_id", month_bucket().alias("timebucket"),
            F.when(label.isin(list(categories)), label).alias("category"), "amount"))
        total = report(batch_id).unionByName(report_changes(newer)).groupBy("timebucket", "category").agg(
            *(F.sum(c).cast(REPORT_STATE[c].dataType).alias(c) for c in ("amount", "amounts", "transactions")))
        write_batch(total.where(F.col("transactions") > 0).coalesce(1), root + "/report", batch_id)
        versions.upsert(newer, batch_id)

    run_until_caught_up(_checkpointed(read_stream(spark, feed_path, LEDGER_LINES, max_files_per_trigger),
                                      root, fold))
    return job_table(spark, "streaming_monthly_spend", report().select(
        "timebucket", "category", F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(28,2)").alias("amount"),
        "transactions"))


# -- load quality ------------------------------------------------------------------------------

CHECK_NAMES = ("null_tx_date", "null_amount", "null_label", "blank_description", "nonstandard_label")

LINE_TALLY = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("copies", T.LongType()),
    *[T.StructField(n, T.BooleanType()) for n in CHECK_NAMES],
    T.StructField("late", T.BooleanType()),
])


def streaming_load_quality(spark: SparkSession, feed_path: str, root: str | None = None,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Per-load quality counts and a quarantine, kept current as lines stream in."""
    root = root or stream_root(spark, "load_quality", feed_path, LINE_TALLY)
    checks = line_checks()

    def tally(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.select("load_id", "tx_id", *[checks[n].alias(n) for n in CHECK_NAMES],
                               is_late().alias("late"))
        per_line = flagged.groupBy("load_id", "tx_id").agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.bool_or(n).alias(n) for n in (*CHECK_NAMES, "late")])
        write_batch(per_line, root + "/tallies", batch_id)
        write_batch(invalid_lines(batch), root + "/quarantine", batch_id)

    run_until_caught_up(_checkpointed(read_stream(spark, feed_path, LEDGER_LINES, max_files_per_trigger),
                                      root, tally))
    tallies = read_batches(spark, root + "/tallies", LINE_TALLY)
    # Distinct lines are found in memory, so the more there are, the more tasks share them.
    tasks = max(spark.sparkContext.defaultParallelism, tallies.count() // LINES_PER_TASK)
    tallies = tallies.repartition(tasks, "load_id", "tx_id")
    per_load = tallies.groupBy("load_id").agg(
        F.sum("copies").alias("lines"),
        F.count_distinct("tx_id").alias("distinct_lines"),
        *[F.sum(F.when(F.col(n), F.col("copies")).otherwise(0)).alias(n) for n in CHECK_NAMES],
        F.sum(F.when(F.col("late"), F.col("copies")).otherwise(0)).alias("late_lines"))
    return per_load.select("load_id", *[F.col(c).cast("long") for c in
                                        ("lines", "distinct_lines", *CHECK_NAMES, "late_lines")])


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines of all batches, one row per line with its total copies."""
    schema = T.StructType([T.StructField("tx_id", T.LongType()), T.StructField("load_id", T.LongType()),
                           T.StructField("reasons", T.ArrayType(T.StringType())),
                           T.StructField("copies", T.LongType())])
    rows = read_batches(spark, root + "/quarantine", schema)
    return rows.groupBy("tx_id", "load_id").agg(F.first("reasons").alias("reasons"),
                                                F.sum("copies").alias("copies"))


# -- decisions -----------------------------------------------------------------------------------

VALID_DECISION = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("decided_at", T.TimestampNTZType()),
])


def streaming_decision_apply(spark: SparkSession, data_dir: str, decisions_path: str | None = None,
                             run_id: int = DEFAULT_RUN_ID, root: str | None = None,
                             max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Apply reviewer decisions to the run's scored 'Other' transactions as they are logged.

    The review universe (static tables) is computed and stored once; each
    micro-batch of decisions is validated against it, valid decisions are
    stored and invalid ones quarantined.  The result applies the latest valid
    decision per transaction over everything stored so far.
    """
    from ledgerlab.plans.review import APPLIED_COLUMNS, review_inputs

    decisions_path = decisions_path or f"{data_dir.rstrip('/')}/label_decisions.parquet"
    root = root or stream_root(spark, f"decision_apply-{run_id}", decisions_path, VALID_DECISION)
    inputs = review_inputs(spark, data_dir, run_id)
    universe = job_table(spark, "review_universe", inputs.universe.drop("logits"))
    current = job_table(spark, "current_labels", inputs.current.select("tx_id", "rule_based_label"))
    runs = inputs.runs

    def validate(batch: DataFrame, batch_id: int) -> None:
        write_batch(valid_decisions(batch, universe).select(*VALID_DECISION.fieldNames()),
                    root + "/valid", batch_id)
        reasons = decision_reasons(batch, current, universe, runs, run_id)
        write_batch(reasons.where(F.size("reasons") > 0), root + "/quarantine", batch_id)

    run_until_caught_up(_checkpointed(read_stream(spark, decisions_path, LABEL_DECISIONS, max_files_per_trigger),
                                      root, validate))
    valid = read_batches(spark, root + "/valid", VALID_DECISION)
    applied = apply_decisions(universe, valid).withColumnRenamed("description", "text")
    return applied.select(*APPLIED_COLUMNS)


# -- suggestions ---------------------------------------------------------------------------------

SUGGESTION_ROW = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("is_other", T.BooleanType()),
    T.StructField("classification", T.StructType([T.StructField("label", T.StringType()),
                                                  T.StructField("score", T.DoubleType())])),
])


def streaming_suggestions(spark: SparkSession, data_dir: str, feed_path: str | None = None,
                          root: str | None = None, sentinel: str = UNLABELLED,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Score new and restated 'Other' transactions with the trained model as lines stream in.

    The model is the final checkpoint of the classifier trained on
    ``data_dir`` (trained first if missing).  Every batch stores, per
    transaction, its newest line with a suggestion when that line is
    'Other'; a newer line that is no longer 'Other' retracts the suggestion.
    """
    from ledgerlab.plans.model import SETTINGS, Scorer, ensure_trained

    feed_path = feed_path or f"{data_dir.rstrip('/')}/ledger_lines.parquet"
    trained = ensure_trained(spark, data_dir, SETTINGS)
    # Another model starts a stream of its own, so scores of two models never mix.
    model_key = location_key(epoch_checkpoint(spark, trained, SETTINGS.epochs))
    root = root or stream_root(spark, f"suggestions-{model_key}", feed_path, SUGGESTION_ROW)
    scorer = Scorer(spark, data_dir, trained, SETTINGS)

    def score(batch: DataFrame, batch_id: int) -> None:
        is_other = F.coalesce(F.col("rule_based_label") == F.lit(sentinel), F.lit(False))
        # Stored, since both parts below read it, and so that all tasks share in the scoring.
        newest = reliable_checkpoint(current_lines(batch, ("load_id", "description", "rule_based_label")).select(
            "tx_id", "load_id", is_other.alias("is_other"), F.when(is_other, F.col("description")).alias("description")))
        scored = scorer.score(newest.where("is_other").withColumnRenamed("description", "text")).select(
            "tx_id", "load_id", "is_other", "classification")
        retracted = newest.where(~F.col("is_other")).select(
            "tx_id", "load_id", "is_other", F.lit(None).cast(SUGGESTION_ROW["classification"].dataType)
            .alias("classification"))
        write_batch(scored.unionByName(retracted), root + "/suggestions", batch_id)

    run_until_caught_up(_checkpointed(read_stream(spark, feed_path, LEDGER_LINES, max_files_per_trigger),
                                      root, score))
    stored = current_lines(read_batches(spark, root + "/suggestions", SUGGESTION_ROW),
                           ("load_id", "is_other", "classification"))
    return stored.where(F.col("is_other")).select("tx_id", "load_id", "classification")
