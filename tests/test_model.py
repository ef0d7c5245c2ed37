"""Classifier jobs: quality bars, resume without retraining, retargeting."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from ledgerlab.operators.classifier import epoch_checkpoint, fresh_output_layer, load_epoch_model
from ledgerlab.plans import model
from tests import brute


@pytest.fixture(scope="module")
def trained(spark, sf001):
    metrics = {r.epoch: r for r in model.classifier_training_run(spark, sf001).collect()}
    return metrics


def test_five_epochs_reach_the_quality_bar(trained):
    assert sorted(trained) == [1, 2, 3, 4, 5]
    assert trained[5].weighted_f1 >= 0.90
    assert all(r.examples == trained[5].examples for r in trained.values())
    assert all(r.log_loss > 0 for r in trained.values())


def test_rerun_resumes_without_retraining(spark, sf001, trained):
    root = model.ensure_trained(spark, sf001)
    before = [epoch_checkpoint(spark, root, e) for e in range(1, 6)]
    again = {r.epoch: r.weighted_f1 for r in model.classifier_training_run(spark, sf001).collect()}
    assert [epoch_checkpoint(spark, root, e) for e in range(1, 6)] == before
    assert again == {e: r.weighted_f1 for e, r in trained.items()}


def test_suggestions_agree_with_unambiguous_pool_texts(spark, sf001, trained):
    rows = model.relabel_suggestions(spark, sf001).collect()
    current = brute.read(sf001, brute.CURRENT_SQL)
    others = current[current["rule_based_label"] == "Other"]
    assert len(rows) == len(others)
    pool = current[current["rule_based_label"].notna() & (current["rule_based_label"] != "Other")]
    labels_by_text = collections.defaultdict(set)
    for text, label in zip(pool["description"], pool["rule_based_label"]):
        labels_by_text[brute.normalize(text)].add(label)
    dictionary = set(pool["rule_based_label"])
    agree = total = 0
    for r in rows:
        assert r.label_string == "Other"
        assert r.classification.label in dictionary
        assert 0 < r.classification.score <= 1
        assert r.input_ids[0] == 2 and r.input_ids[-1] == 3 and len(r.input_ids) <= 512
        known = labels_by_text.get(brute.normalize(r.text))
        if known is not None and len(known) == 1:
            total += 1
            agree += r.classification.label in known
    assert total > 0 and agree / total >= 0.90


def test_retarget_keeps_hidden_layer(spark, sf001, trained):
    layers = {r.layer: r for r in model.model_retarget(spark, sf001).collect()}
    assert layers[1].origin == "kept" and layers[2].origin == "fresh"
    base = load_epoch_model(spark, model.ensure_trained(spark, sf001), 5)
    weights = np.asarray(base.weights.toArray())
    new = fresh_output_layer(weights, list(base.getLayers()), 3, seed=1)
    kept = layers[1].weights
    assert np.array_equal(new[:kept], weights[:kept])
    assert len(new) == kept + base.getLayers()[1] * 3 + 3


def test_stored_retargeted_network_keeps_the_hidden_weights(spark, sf001, trained):
    row = model.retarget_weights_check(spark, sf001).first()
    pool = brute.read(sf001, brute.CURRENT_SQL)["rule_based_label"].dropna()
    assert row.hidden_weights > 0 and (row.changed, row.max_abs_diff) == (0, 0.0)
    assert row.classes == pool[pool != "Other"].nunique()


def test_retrain_with_corrections_reaches_its_bar(spark, sf001, trained):
    rows = {r.epoch: r for r in model.retrain_with_corrections(spark, sf001).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[5].weighted_f1 >= 0.85
    pool = brute.read(sf001, brute.CURRENT_SQL)
    labelled = pool[pool["rule_based_label"].notna() & (pool["rule_based_label"] != "Other")]
    assert rows[5].examples >= -(-len(labelled) // 10)


def test_training_resumes_after_a_stop(spark, sf0001, tmp_path):
    from dataclasses import replace

    root = str(tmp_path / "classifier")
    short = replace(model.SETTINGS, epochs=2, iterations_per_epoch=3)
    model.classifier_training_run(spark, sf0001, root=root, settings=short).collect()
    kept = [epoch_checkpoint(spark, root, e) for e in (1, 2)]
    full = replace(short, epochs=5)
    rows = model.classifier_training_run(spark, sf0001, root=root, settings=full).collect()
    assert sorted(r.epoch for r in rows) == [1, 2, 3, 4, 5]
    assert [epoch_checkpoint(spark, root, e) for e in (1, 2)] == kept
    assert all(epoch_checkpoint(spark, root, e) is not None for e in (3, 4, 5))


def test_new_lines_start_a_new_training(spark, sf0001, tmp_path):
    from dataclasses import replace

    from ledgerlab.plans.training_data import labelled_extract_cache
    from ledgerlab.sources.tables import read_ledger_lines

    lines = read_ledger_lines(spark, sf0001)
    spark.read.parquet(f"{sf0001}/wordpiece_vocab.parquet").write.parquet(f"{tmp_path}/wordpiece_vocab.parquet")
    lines.where("tx_id % 2 = 0").write.parquet(f"{tmp_path}/ledger_lines.parquet")
    short = replace(model.SETTINGS, epochs=1, iterations_per_epoch=2)
    first = model.ensure_trained(spark, str(tmp_path), short)
    lines.where("tx_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/ledger_lines.parquet")
    assert model.ensure_trained(spark, str(tmp_path), short) == first  # the stored extract is still the old one
    labelled_extract_cache(spark, str(tmp_path), refresh=True)
    assert model.ensure_trained(spark, str(tmp_path), short) != first


def test_fine_tuning_reuses_the_features_of_the_first_training(spark, sf0001, monkeypatch):
    from dataclasses import replace

    short = replace(model.SETTINGS, epochs=1, seed=7)
    model.ensure_trained(spark, sf0001, short)
    monkeypatch.delattr(model, "featurize")
    assert model.retargeted_training_run(spark, sf0001, settings=short).count() == 2
