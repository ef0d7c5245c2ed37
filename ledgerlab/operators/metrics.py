"""Classification metrics as aggregations.

Every scored row contributes two events: one to its true class (support,
a true positive when the prediction agrees, its log loss) and one to its
predicted class (a prediction).  Summing events per class gives support,
predicted and tp for all classes in one partial aggregation; a second, tiny
aggregation turns them into accuracy, mean log loss and support-weighted F1:

    weighted_f1 = sum_c support_c / n * 2 tp_c / (support_c + predicted_c)

A class that is only ever predicted has support 0 and so no weight; one that is
never predicted scores 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.constants import DEFAULT_SEED
from ledgerlab.functions.scores import argmax_first, encode_label, log_probability


def labelled_outputs(outputs: DataFrame, truth: DataFrame, label_col: str = "rule_based_label") -> DataFrame:
    """Attach the true class (position of the tx's label in the run's list, exact match).

    ``outputs`` must carry ``labels`` and valid ``logits``; rows whose tx is
    unknown or whose label is not in the run's list are left out.
    """
    joined = outputs.join(truth.select("tx_id", F.col(label_col).alias("_truth"),
                                       *[c for c in truth.columns if c not in ("tx_id", label_col)]),
                          "tx_id")
    return (joined.withColumn("true_class", encode_label("labels", "_truth"))
            .where(F.col("true_class").isNotNull())
            .withColumn("pred_class", argmax_first("logits"))
            .withColumn("row_loss", -log_probability("logits", "true_class"))
            .drop("_truth"))


def class_tallies(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and class: support, predicted, tp and the summed log loss."""
    hit = (F.col("true_class") == F.col("pred_class")).cast("long")
    events = F.array(
        F.struct(F.col("true_class").alias("class_id"), F.lit(1).cast("long").alias("support"),
                 F.lit(0).cast("long").alias("predicted"), hit.alias("tp"), F.col("row_loss").alias("loss")),
        F.struct(F.col("pred_class").alias("class_id"), F.lit(0).cast("long").alias("support"),
                 F.lit(1).cast("long").alias("predicted"), F.lit(0).cast("long").alias("tp"),
                 F.lit(0.0).alias("loss")),
    )
    exploded = rows.select(*group, F.explode(events).alias("_e")).select(*group, "_e.*")
    return exploded.groupBy(*group, "class_id").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
        F.sum("tp").alias("tp"), F.sum("loss").alias("loss"))


def summary_metrics(tallies: DataFrame, group: Sequence[str]) -> DataFrame:
    """Examples, accuracy, weighted F1 and mean log loss per group."""
    f1_part = F.when(F.col("support") > 0,
                     F.col("support") * 2 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    out = tallies.groupBy(*group).agg(
        F.sum("support").alias("examples"),
        F.sum("tp").alias("_tp"),
        F.sum(f1_part).alias("_f1"),
        F.sum("loss").alias("_loss"))
    return out.select(*group, F.col("examples").cast("long"),
                      (F.col("_tp") / F.col("examples")).cast("double").alias("accuracy"),
                      (F.col("_f1") / F.col("examples")).cast("double").alias("weighted_f1"),
                      (F.col("_loss") / F.col("examples")).cast("double").alias("log_loss"))


def weighted_f1(df: DataFrame, label: str, prediction: str, group: Sequence[str] = ()) -> DataFrame:
    """Support-weighted F1 of integer ``label`` against ``prediction`` per group.

    Empty input gives no row per group (NULL overall when ungrouped).
    """
    rows = df.select(*group, F.col(label).alias("true_class"), F.col(prediction).alias("pred_class"),
                     F.lit(0.0).alias("row_loss"))
    return summary_metrics(class_tallies(rows, list(group)), list(group)).select(*group, "examples",
                                                                               "weighted_f1")


def f1_intervals(cells: DataFrame, group: Sequence[str], resamples: int = 10_000, level: float = 0.95,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Per group: ``examples``, ``weighted_f1`` and its bootstrap interval ``low`` to ``high``.

    ``cells`` counts the rows ``n`` per ``true_class`` and ``pred_class``.  The
    score depends on these counts alone, and drawing rows with replacement
    draws the counts from a multinomial distribution; so resampling costs the
    same for a thousand rows and for a billion.
    """
    schema = T.StructType([*(cells.schema[c] for c in group), T.StructField("examples", T.LongType()),
                           *(T.StructField(c, T.DoubleType()) for c in ("weighted_f1", "low", "high"))])

    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["true_class", "pred_class"])
        n, classes = int(rows["n"].sum()), sorted({*rows["true_class"], *rows["pred_class"]})
        true, predicted = (rows[c].to_numpy()[:, None] == np.array(classes) for c in ("true_class", "pred_class"))

        def score(counts: np.ndarray) -> np.ndarray:
            support = counts @ true
            both = support + counts @ predicted
            return (support * 2 * (counts @ (true & predicted)) / np.maximum(both, 1)).sum(axis=1) / n

        draws = np.random.default_rng([seed, *(int(k) & 0xFFFFFFFFFFFFFFFF for k in key)]).multinomial(
            n, rows["n"].to_numpy() / n, resamples)
        low, high = np.quantile(score(draws), [(1 - level) / 2, (1 + level) / 2])
        return pd.DataFrame([[*key, n, score(rows["n"].to_numpy()[None, :])[0], low, high]], columns=schema.names)

    return cells.groupBy(*group).applyInPandas(resample, schema)
