"""Evaluation of stored classifier outputs against the current rule labels.

The scorer writes one logits array per (run, epoch, transaction): 'test'
rows for held-out labelled lines after every epoch and 'predict' rows for
'Other' lines after the last one.  These jobs decode, validate and grade them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlab.constants import UNLABELLED
from ledgerlab.functions.dates import year_bucket
from ledgerlab.functions.scores import (
    argmax_first,
    decode_label,
    has_tie,
    softmax,
    top_probability,
)
from ledgerlab.operators.calibration import fit_temperatures
from ledgerlab.operators.metrics import class_tallies, f1_intervals, labelled_outputs, summary_metrics
from ledgerlab.operators.scoring import (
    distinct_outputs,
    has_logits,
    last_epoch_rows,
    run_suggestions,
    valid_for_run,
    with_run,
)
from ledgerlab.plans.reports import current_ledger
from ledgerlab.session import reliable_checkpoint
from ledgerlab.sources.datasets import job_table
from ledgerlab.sources.runs import read_run
from ledgerlab.sources.tables import read_model_runs, read_scorer_outputs

RUN_EPOCH = ("run_id", "epoch")


def logit_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class id (first largest logit) of every stored output, and whether it tied."""
    outputs = distinct_outputs(read_scorer_outputs(spark, data_dir)).where(has_logits())
    return outputs.select("run_id", "epoch", "tx_id", "split",
                          argmax_first("logits").alias("class_id"), has_tie("logits").alias("tied"))


def top_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best label and its softmax probability, decoded through the run's label list."""
    outputs = distinct_outputs(read_scorer_outputs(spark, data_dir))
    scored = with_run(outputs, read_model_runs(spark, data_dir)).where(valid_for_run())
    best = argmax_first("logits")
    return scored.select("run_id", "epoch", "tx_id", "split",
                         F.struct(decode_label("labels", best).alias("label"),
                                  top_probability("logits").alias("score")).alias("classification"))


def softmax_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full probability vector per stored output, in logit order, and its maximum."""
    outputs = distinct_outputs(read_scorer_outputs(spark, data_dir)).where(has_logits())
    return outputs.select("run_id", "epoch", "tx_id", softmax("logits").alias("probs"),
                          top_probability("logits").alias("max_prob"))


def held_out_rows(spark: SparkSession, data_dir: str, last_epoch_only: bool = False,
                  run_id: int | None = None) -> DataFrame:
    """Distinct valid 'test' outputs with true class, predicted class and log loss.

    All delivered runs, or the one delivered or published run ``run_id``.
    """
    if run_id is None:
        runs, outputs = read_model_runs(spark, data_dir), read_scorer_outputs(spark, data_dir)
    else:
        runs, outputs = read_run(spark, data_dir, run_id)
    test = last_epoch_rows(outputs, "test") if last_epoch_only else outputs.where(F.col("split") == "test")
    rows = with_run(distinct_outputs(test), runs).where(valid_for_run())
    truth = current_ledger(spark, data_dir, ("rule_based_label", "tx_date"))
    return labelled_outputs(rows, truth)


def run_epoch_metrics(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Held-out examples, accuracy, weighted F1 and mean log loss per run and epoch.

    Covers all delivered runs, or only ``run_id``, which may be a published one.
    """
    rows = held_out_rows(spark, data_dir, run_id=run_id)
    return summary_metrics(class_tallies(rows, RUN_EPOCH), RUN_EPOCH)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support for every label of the run, per epoch with rows."""
    rows = held_out_rows(spark, data_dir)
    tallies = class_tallies(rows, RUN_EPOCH)
    epochs = tallies.select(*RUN_EPOCH).distinct()
    grid = (epochs.join(read_model_runs(spark, data_dir).select("run_id", "labels"), "run_id")
            .select(*RUN_EPOCH, F.posexplode("labels").alias("class_id", "label"))
            .withColumn("class_id", F.col("class_id").cast("int")))
    cells = grid.join(tallies, [*RUN_EPOCH, "class_id"], "left")
    support = F.coalesce(F.col("support"), F.lit(0)).cast("long")
    predicted = F.coalesce(F.col("predicted"), F.lit(0)).cast("long")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("long")
    out = cells.select(*RUN_EPOCH, "label", support.alias("support"), predicted.alias("predicted"),
                       tp.alias("tp"))
    return out.select(
        "*",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).cast("double").alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).cast("double").alias("recall"),
        F.when(F.col("support") + F.col("predicted") > 0,
               2 * F.col("tp") / (F.col("support") + F.col("predicted"))).cast("double").alias("f1"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells of the confusion matrix (true x predicted label) per run and epoch."""
    rows = held_out_rows(spark, data_dir)
    cells = rows.groupBy(*RUN_EPOCH, "labels", "true_class", "pred_class").agg(
        F.count(F.lit(1)).alias("examples"))
    return cells.select(*RUN_EPOCH, decode_label("labels", "true_class").alias("true_label"),
                        decode_label("labels", "pred_class").alias("predicted_label"), "examples")


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch with the best held-out weighted F1 per run (earliest on ties), beside the last epoch."""
    metrics = run_epoch_metrics(spark, data_dir)
    best = F.max_by(F.struct("epoch", "weighted_f1"), F.struct(F.col("weighted_f1"), -F.col("epoch")))
    last = F.max_by(F.struct("epoch", "weighted_f1"), F.col("epoch"))
    per_run = metrics.groupBy("run_id").agg(best.alias("_best"), last.alias("_last"),
                                            F.count(F.lit(1)).alias("epochs_scored"))
    return per_run.select("run_id", F.col("_best.epoch").alias("best_epoch"),
                          F.col("_best.weighted_f1").alias("best_f1"),
                          F.col("_last.epoch").alias("last_epoch"), F.col("_last.weighted_f1").alias("last_f1"),
                          F.col("epochs_scored").cast("long"))


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Accuracy against confidence in equal-width bins of the top probability, last epoch."""
    rows = held_out_rows(spark, data_dir, last_epoch_only=True)
    score = top_probability("logits")
    binned = rows.select("run_id", "epoch", score.alias("score"),
                         (F.col("true_class") == F.col("pred_class")).cast("double").alias("hit"))
    binned = binned.withColumn("bin", F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int"))
    out = binned.groupBy("run_id", "epoch", "bin").agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg("score").alias("mean_score"), F.avg("hit").alias("accuracy"))
    return out.select("run_id", F.col("epoch").cast("int"), "bin", "examples", "mean_score", "accuracy",
                      (F.col("mean_score") - F.col("accuracy")).alias("gap"))


def f1_by_transaction_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 of each run's last epoch per transaction year."""
    rows = held_out_rows(spark, data_dir, last_epoch_only=True).withColumn("year", year_bucket("tx_date"))
    metrics = summary_metrics(class_tallies(rows, ("run_id", "year")), ("run_id", "year"))
    return metrics.select("run_id", "year", "examples", "weighted_f1")


def score_output_validation(spark: SparkSession, data_dir: str, sentinel: str = UNLABELLED,
                            output_root: str | None = None) -> DataFrame:
    """Per run: stored rows, distinct rows and the count failing each check.

    Failing distinct rows, with the list of failed checks, are written to a
    quarantine table.
    """
    outputs = read_scorer_outputs(spark, data_dir)
    runs = read_model_runs(spark, data_dir)
    row_counts = outputs.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct = with_run(distinct_outputs(outputs), runs, how="left")
    truth = current_ledger(spark, data_dir, ("rule_based_label",)).withColumn("_known", F.lit(True))
    checked = distinct.join(truth, "tx_id", "left")
    label_in_run = F.coalesce(F.array_contains("labels", F.col("rule_based_label")), F.lit(False))
    checks = {
        "null_logits": F.col("logits").isNull(),
        "bad_length": F.col("logits").isNotNull()
        & (F.col("labels").isNull() | (F.size("logits") != F.size("labels"))),
        "missing_tx": F.col("_known").isNull(),
        "epoch_out_of_range": (F.col("epoch") < 1) | F.coalesce(F.col("epoch") > F.col("run_epochs"), F.lit(False)),
        "test_label_outside": (F.col("split") == "test") & ~label_in_run,
        "predict_not_other": (F.col("split") == "predict")
        & ~F.coalesce(F.col("rule_based_label") == F.lit(sentinel), F.lit(False)),
    }
    flagged = checked.select("run_id", "epoch", "tx_id", "split", "logits",
                             *[c.alias(name) for name, c in checks.items()])
    quarantine = flagged.select(
        "run_id", "epoch", "tx_id", "split", "logits",
        F.filter(F.array(*[F.when(F.col(n), F.lit(n)) for n in sorted(checks)]), lambda x: x.isNotNull())
        .alias("reasons"))
    job_table(spark, "scorer_output_quarantine", quarantine.where(F.size("reasons") > 0), root=output_root)
    counts = flagged.groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_rows"),
                                           *[F.count_if(F.col(n)).alias(n) for n in checks])
    return row_counts.join(counts, "run_id").select(
        "run_id", "rows", "distinct_rows", *[F.col(n).cast("long") for n in checks])


def run_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Other' transactions on which two or more runs suggest different labels.

    Each transaction gathers at most one suggestion per registered run, so the
    collected list is bounded by the size of the run registry.
    """
    suggestions = run_suggestions(read_scorer_outputs(spark, data_dir), read_model_runs(spark, data_dir))
    per_tx = suggestions.groupBy("tx_id").agg(
        F.sort_array(F.collect_list(F.struct("run_id", F.col("suggested_label").alias("label"))))
        .alias("suggestions"),
        F.count_distinct("suggested_label").alias("n_labels"))
    return (per_tx.where((F.size("suggestions") >= 2) & (F.col("n_labels") >= 2))
            .select("tx_id", "suggestions", F.col("n_labels").cast("int")))


def suggestion_mix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and mean score of each suggested label over a run's 'Other' outputs."""
    suggestions = run_suggestions(read_scorer_outputs(spark, data_dir), read_model_runs(spark, data_dir))
    mix = suggestions.groupBy("run_id", "suggested_label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"))
    run_total = F.sum("rows").over(Window.partitionBy("run_id"))
    return mix.select("run_id", "suggested_label", "rows", (F.col("rows") / run_total).cast("double").alias("share"),
                      "mean_score")


def run_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's held-out weighted F1 at its last graded epoch, with a 95% bootstrap interval."""
    cells = held_out_rows(spark, data_dir).groupBy(*RUN_EPOCH, "true_class", "pred_class").agg(
        F.count(F.lit(1)).alias("n"))
    last = F.max("epoch").over(Window.partitionBy("run_id"))  # over a few cells per run and epoch
    return f1_intervals(cells.withColumn("_last", last).where(F.col("epoch") == F.col("_last")).drop("_last"), RUN_EPOCH)


def calibrated_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's suggestions with their score as stored and as corrected by a temperature.

    The temperature is fitted on the run's held-out rows at the last epoch
    that has usable ones, and stored for later scoring.  It never changes a label.
    """
    runs = read_model_runs(spark, data_dir)
    finite = F.forall("logits", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = reliable_checkpoint(with_run(distinct_outputs(read_scorer_outputs(spark, data_dir)), runs).where(
        valid_for_run() & finite))
    graded = labelled_outputs(last_epoch_rows(usable, "test"), current_ledger(spark, data_dir, ("rule_based_label",)))
    fitted = fit_temperatures(reliable_checkpoint(graded.select("run_id", "logits", "true_class")))
    stored = job_table(spark, "run_temperatures", runs.select("run_id", F.coalesce(F.create_map(
        *(F.lit(x) for pair in fitted.items() for x in pair)).cast("map<bigint,double>")[F.col("run_id")],
        F.lit(1.0)).alias("temperature")))
    rows = last_epoch_rows(usable, "predict").join(F.broadcast(stored), "run_id")  # a row per run
    cooled = F.transform("logits", lambda x: x / F.col("temperature"))
    return rows.select("run_id", "tx_id", decode_label("labels", argmax_first("logits")).alias("label"),
                       top_probability("logits").alias("score"), "temperature",
                       top_probability(cooled).alias("calibrated_score"))
