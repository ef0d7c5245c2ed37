"""Training examples agree with the split, the dictionary and the tokenizer jobs."""

from __future__ import annotations

from ledgerlab.plans import tokens, training_data


def test_examples_combine_split_dictionary_and_ids(spark, sf001):
    examples = {r.tx_id: r for r in training_data.training_examples_build(spark, sf001).collect()}
    split = {r.tx_id: (r.position, r.split) for r in training_data.train_test_split(spark, sf001).collect()}
    ids = {r.label_string: r.label_id for r in training_data.label_dictionary_job(spark, sf001).collect()}
    unpadded = {r.tx_id: list(r.input_ids) for r in tokens.wordpiece_ids(spark, sf001).collect()}
    assert examples.keys() == split.keys()
    widths = {}
    for tx, row in examples.items():
        assert (row.position, row.split) == split[tx]
        assert row.labels == ids[row.label_string]
        real = sum(row.attention_mask)
        assert list(row.input_ids[:real]) == unpadded[tx]
        assert all(i == 0 for i in row.input_ids[real:])
        widths.setdefault(row.split, set()).add(len(row.input_ids))
    for name, seen in widths.items():
        assert len(seen) == 1
        longest = max(len(unpadded[tx]) for tx, r in examples.items() if r.split == name)
        assert seen == {longest}


def test_splits_are_padded_without_sorting_their_rows(spark, sf0001, monkeypatch):
    saved = []
    save = training_data.save_dataset
    monkeypatch.setattr(training_data, "save_dataset", lambda df, path, **k: saved.append((path, k)) or save(df, path, **k))
    rows = training_data.training_examples_build(spark, sf0001)
    stored = [path.rsplit("/", 1)[-1] for path, options in saved if "/examples" in path and not options]
    assert sorted(stored) == ["split=test", "split=train"]
    assert {r.split for r in rows.select("split").distinct().collect()} == {"test", "train"}
