"""Scoring with a caller's model, and the search for training settings."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlab.functions.wordpiece import build_tokenizer, load_vocabulary
from ledgerlab.operators.linear import LinearSettings, SparseRows, logits_of, train_linear
from ledgerlab.operators.text_model import TextModel, add_logits
from ledgerlab.plans import own_models, review, training_data
from ledgerlab.sources.tables import read_wordpiece_vocab


def length_model(width: int) -> TextModel:
    """Made up for the test: numbers that follow from the length of a text."""
    def load():
        return lambda texts: np.array([[len(t) * (k + 1) % 7 for k in range(width)] for t in texts], float)

    return TextModel("lengths", ["Fuel", "Cafe", "Groceries"], load, batch_size=3)


def test_batches_change_nothing_and_wrong_shapes_fail(spark):
    texts = ["", None, "a", "abc", "x" * 50, "ß★", "abc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "tx_id long, text string")
    for parts in (1, 3):
        found = {r.tx_id: r.logits for r in add_logits(rows.repartition(parts), length_model(3)).collect()}
        assert found == {i: [len(t or "") * (k + 1) % 7 for k in range(3)] for i, t in enumerate(texts)}
    assert add_logits(rows.limit(0), length_model(3)).count() == 0
    with pytest.raises(Exception, match="3 labels"):
        add_logits(rows, length_model(2)).collect()


def test_default_model_counts_pieces_and_its_run_can_be_reviewed(spark, sf0001):
    scored = own_models.own_model_scoring(spark, sf0001)
    vocabulary = load_vocabulary(read_wordpiece_vocab(spark, sf0001))
    tokenizer = build_tokenizer(vocabulary.pieces)
    lines, pieces = Counter(), defaultdict(Counter)
    for r in training_data.labelled_extract_cache(spark, sf0001).collect():
        lines[r.label_string] += 1
        pieces[r.label_string].update(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    labels = [r.label_string for r in training_data.label_dictionary_job(spark, sf0001).orderBy("label_id").collect()]
    rows = scored.collect()
    for r in rows[:200]:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        expected = [math.log(lines[c] / sum(lines.values())) + sum(
            math.log((pieces[c][i] + 1) / (pieces[c].total() + vocabulary.size)) for i in ids) for c in labels]
        assert r.logits == pytest.approx(expected, rel=1e-9)
        assert r.classification.label == labels[int(np.argmax(r.logits))] and r.label_string == "Other"
        assert r.classification.score == pytest.approx(1 / np.exp(np.array(r.logits) - max(r.logits)).sum())
    model = own_models.piece_count_model(spark, sf0001)
    run_id = own_models.publish_scores(spark, sf0001, model, scored)
    assert run_id == own_models.publish_scores(spark, sf0001, model, scored)
    queue = review.review_queue(spark, sf0001, run_id).collect()
    suggested = {r.tx_id: r.classification.label for r in rows}
    assert queue and all(suggested[r.tx_id] == r.suggested_label for r in queue)


def test_linear_training_separates_classes_with_a_large_vocabulary(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 3, 1500)
    # Made up: each class has pieces of its own among 30,000, and shares others.
    ids = [(rng.integers(0, 40, 3) + 10_000 * c).tolist() + rng.integers(500, 900, 4).tolist() for c in labels]
    ids[0], ids[1] = [], [int(labels[1]) * 10_000]
    rows = spark.createDataFrame([(i, x, int(c)) for i, (x, c) in enumerate(zip(ids, labels))],
                                 "position long, ids array<int>, labels long")
    weights = train_linear(rows, 30_000, 3, [LinearSettings(0.1), LinearSettings(0.1, 64, 0.0)], epochs=2)
    import pyarrow as pa

    flat = SparseRows(pa.array(ids, pa.list_(pa.int32())), 30_000)
    for w in weights:
        assert (logits_of(w, *flat.part(0, len(ids))).argmax(axis=1) == labels).mean() > 0.98
    assert not train_linear(rows.limit(0), 5, 3, [LinearSettings()]).any()


def test_search_chooses_on_validation_and_stores_its_model(spark, sf001):
    found = own_models.training_settings_search(spark, sf001).orderBy("setting").collect()
    best = max(found, key=lambda r: (r.validation_f1, -r.setting))
    assert [r.setting for r in found if r.chosen] == [best.setting] and best.test_f1 >= 0.90
    assert all((r.test_f1 is None) != r.chosen for r in found)
    pool = training_data.labelled_extract_cache(spark, sf001).limit(500)
    model = own_models.chosen_model(spark, sf001)
    rows = add_logits(pool, model).collect()
    assert np.mean([model.labels[int(np.argmax(r.logits))] == r.label_string for r in rows]) > 0.9


def test_settings_with_equal_steps_learn_as_if_alone():
    import pyarrow as pa

    from ledgerlab.operators.linear import Steps

    rng = np.random.default_rng(5)
    rows = SparseRows(pa.array([rng.integers(0, 30, n).tolist() for n in rng.integers(0, 9, 70)], pa.list_(pa.int32())), 30)
    labels, start = rng.integers(0, 3, 70), rng.normal(size=(2, 31, 3))
    settings = [LinearSettings(0.1, 16, 0.01), LinearSettings(0.02, 16, 0.0)]
    together = Steps(start, settings)
    together.take(rows, labels)
    for number, setting in enumerate(settings):
        alone = Steps(start[number:number + 1], [setting])
        alone.take(rows, labels)
        assert np.allclose(together.result()[number], alone.result()[0])
        assert not np.allclose(start[number], alone.result()[0])
