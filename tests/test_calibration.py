"""Fitted temperatures and F1 intervals against plain searches and resampling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlab.operators.calibration import fit_temperatures
from ledgerlab.operators.metrics import f1_intervals
from ledgerlab.plans import evaluation


def mean_loss(logits: np.ndarray, true: np.ndarray, t: float) -> float:
    x = logits / t
    x = x - x.max(axis=1, keepdims=True)
    return float((np.log(np.exp(x).sum(axis=1)) - x[np.arange(len(x)), true]).mean())


def test_temperatures_minimise_the_held_out_loss(spark):
    rng = np.random.default_rng(5)
    rows, samples = [], {}
    for run, scale in ((1, 6.0), (2, 0.4), (3, 1.0)):
        logits = rng.normal(size=(400, 4))
        true = np.array([rng.choice(4, p=np.exp(x) / np.exp(x).sum()) for x in logits])
        samples[run] = (logits * scale, true)
        rows += [(run, x.tolist(), int(c)) for x, c in zip(*samples[run])]
    rows += [(4, [2.0, 2.0], 1), (5, [3.0, 1.0], 0), (6, [3.0, 1.0], 1)]
    found = fit_temperatures(spark.createDataFrame(rows, "run_id long, logits array<double>, true_class int"))
    for run, (logits, true) in samples.items():
        near = min(mean_loss(logits, true, found[run] * f) for f in (0.99, 1.01))
        assert mean_loss(logits, true, found[run]) < near
    assert (found[4], found[5], found[6]) == (1.0, 0.05, 20.0)


def test_calibrated_scores_keep_labels_and_lower_the_loss(spark, sf001):
    found = evaluation.calibrated_suggestions(spark, sf001)
    stored = {(r.run_id, r.tx_id): r for r in evaluation.run_suggestions(
        evaluation.read_scorer_outputs(spark, sf001), evaluation.read_model_runs(spark, sf001)).collect()}
    rows = found.collect()
    assert len(rows) == len(stored)
    for r in rows:
        kept = stored[r.run_id, r.tx_id]
        assert r.label == kept.suggested_label and r.score == pytest.approx(kept.score)
        x = np.array(kept.logits) / r.temperature
        assert r.calibrated_score == pytest.approx(1 / np.exp(x - x.max()).sum())
    graded = evaluation.held_out_rows(spark, sf001, last_epoch_only=True)
    temperature = {r.run_id: r.temperature for r in found.select("run_id", "temperature").distinct().collect()}
    for run, t in temperature.items():
        test = graded.where(F.col("run_id") == run).select("logits", "true_class").collect()
        logits, true = np.array([r.logits for r in test]), np.array([r.true_class for r in test])
        assert mean_loss(logits, true, t) <= min(mean_loss(logits, true, t * f) for f in (0.98, 1.0, 1.02)) + 1e-12


def f1(true: np.ndarray, guess: np.ndarray) -> float:
    total = 0.0
    for c in set(true.tolist()):
        support, tp = (true == c).sum(), ((true == c) & (guess == c)).sum()
        total += support * 2 * tp / (support + (guess == c).sum())
    return total / len(true)


def test_interval_equals_resampled_rows(spark):
    rng = np.random.default_rng(6)
    true = rng.choice(4, 600, p=[0.5, 0.3, 0.15, 0.05])
    guess = np.where(rng.random(600) < 0.8, true, rng.integers(0, 4, 600))
    rows = spark.createDataFrame([(1, int(t), int(g)) for t, g in zip(true, guess)] + [(2, 0, 0), (2, 1, 1)] * 60,
                                 "run_id long, true_class int, pred_class int")
    cells = rows.groupBy("run_id", "true_class", "pred_class").agg(F.count(F.lit(1)).alias("n"))
    found = {r.run_id: r for r in f1_intervals(cells, ["run_id"]).collect()}
    picks = [rng.integers(0, 600, 600) for _ in range(4000)]
    low, high = np.quantile([f1(true[p], guess[p]) for p in picks], [0.025, 0.975])
    allowed = (high - low) / 10 + 2 / 600
    assert found[1].weighted_f1 == pytest.approx(f1(true, guess)) and found[1].examples == 600
    assert abs(found[1].low - low) < allowed and abs(found[1].high - high) < allowed
    assert (found[2].low, found[2].high, found[2].weighted_f1) == (1, 1, 1)
    again = {r.run_id: r for r in f1_intervals(cells.orderBy("n").repartition(3), ["run_id"]).collect()}
    assert again == found


def test_run_intervals_hold_the_reported_scores(spark, sf001):
    reported = {(r.run_id, r.epoch): r for r in evaluation.run_epoch_metrics(spark, sf001).collect()}
    found = evaluation.run_f1_intervals(spark, sf001).collect()
    assert {r.run_id for r in found} == {run for run, _ in reported}
    for r in found:
        assert r.epoch == max(e for run, e in reported if run == r.run_id)
        assert r.weighted_f1 == pytest.approx(reported[r.run_id, r.epoch].weighted_f1)
        assert 0 <= r.low <= r.weighted_f1 <= r.high <= 1
