"""Stored classifier outputs: de-duplication, validity and decoded suggestions.

Retried scoring batches store exact copies; rows that agree on
``(run_id, epoch, tx_id)`` are identical, so a DISTINCT over the projected
columns removes them with a hash aggregation that combines map-side.

The run registry (``model_runs``) is a handful of rows; joins against it are
left to Spark, which broadcasts it from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlab.functions.scores import argmax_first, decode_label, top_probability

OUTPUT_KEY = ("run_id", "epoch", "tx_id")


def distinct_outputs(outputs: DataFrame, columns=("run_id", "epoch", "tx_id", "split", "logits")) -> DataFrame:
    """One row per ``(run_id, epoch, tx_id)``; copies collapse."""
    return outputs.select(*columns).distinct()


def has_logits() -> F.Column:
    """Logits present and not empty."""
    return F.col("logits").isNotNull() & (F.size("logits") > 0)


def with_run(outputs: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the run's label list, epoch count and token limit."""
    registry = runs.select("run_id", "labels", F.col("epochs").alias("run_epochs"),
                           F.col("max_length").alias("run_max_length"))
    return outputs.join(registry, "run_id", how)


def valid_for_run() -> F.Column:
    """Logits present and one per class of the run."""
    return F.col("logits").isNotNull() & (F.size("logits") == F.size("labels"))


def last_epoch_rows(outputs: DataFrame, split: str) -> DataFrame:
    """Rows of ``split`` at each run's largest epoch having rows of that split.

    The per-run table has one row per run, bounded like the run registry, and
    is broadcast: shuffling the outputs by run id would put each run's rows
    in a single task.
    """
    rows = outputs.where(F.col("split") == split)
    last = rows.groupBy("run_id").agg(F.max("epoch").alias("_last_epoch"))
    return (rows.join(F.broadcast(last), "run_id")
            .where(F.col("epoch") == F.col("_last_epoch"))
            .drop("_last_epoch"))


def add_prediction(df: DataFrame) -> DataFrame:
    """Add ``class_id`` (first largest logit), ``suggested_label`` and its ``score``."""
    return (df.withColumn("class_id", argmax_first("logits"))
            .withColumn("suggested_label", decode_label("labels", "class_id"))
            .withColumn("score", top_probability("logits")))


def run_suggestions(outputs: DataFrame, runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """Suggested label and score per (run, tx) from the run's last 'predict' epoch.

    Only rows whose logits are present and sized for the run's labels count.
    """
    scoped = outputs if run_id is None else outputs.where(F.col("run_id") == F.lit(run_id))
    latest = distinct_outputs(last_epoch_rows(scoped, "predict"))
    valid = with_run(latest, runs).where(valid_for_run())
    return add_prediction(valid)
