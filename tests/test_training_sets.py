"""Splits by text, batches of similar length and the maintained extract, against plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlab.functions.text import normalize_description
from ledgerlab.operators.sampling import group_split
from ledgerlab.plans import training_data
from ledgerlab.sources.tables import LEDGER_LINES, read_ledger_lines


def expected_split(keys: dict[int, str], seed: int, size: float) -> dict[int, str]:
    counts = Counter(keys.values())
    side, before = {}, 0
    for key in sorted(counts, key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k)):
        side[key] = "test" if before < math.ceil(size * len(keys)) else "train"
        before += counts[key]
    return {t: side[k] for t, k in keys.items()}


def test_equal_texts_stay_on_one_side(spark, sf001, odd):
    for folder in (sf001, odd):
        pool = training_data.labelled_extract_cache(spark, folder).collect()
        keys = {r.tx_id: normalize_description(r.text) or str(r.tx_id) for r in pool}
        found = training_data.text_group_split(spark, folder).collect()
        assert {r.tx_id: r.group_key for r in found} == keys and len(found) == len(keys)
        assert {r.tx_id: r.split for r in found} == expected_split(keys, 42, 0.1)


def test_group_split_of_few_and_no_rows(spark):
    rows = spark.createDataFrame([(i, k) for i, k in enumerate("aaaaaaabbc")], "tx_id long, k string")
    for size in (0.05, 0.5, 0.95):
        found = {r.tx_id: r.split for r in group_split(rows, "k", 1, size).collect()}
        assert found == expected_split({r.tx_id: r.k for r in rows.collect()}, 1, size)
    assert group_split(rows.limit(0), "k").count() == 0


def test_batches_hold_rows_of_similar_length(spark, sf0001):
    tokens, _, _ = training_data.encoded_examples(spark, sf0001)
    ids = defaultdict(dict)
    for r in tokens.collect():
        ids[r.split][r.tx_id] = (r.input_ids, r.labels)
    found = {r.tx_id: r for r in training_data.padded_batches(spark, sf0001, batch_size=7).collect()}
    assert len(found) == sum(map(len, ids.values()))
    for split, rows in ids.items():
        ranked = sorted(rows, key=lambda t: (len(rows[t][0]), t))
        for place, t in enumerate(ranked):
            width = len(rows[ranked[min(place // 7 * 7 + 6, len(ranked) - 1)]][0])
            own, labels = rows[t]
            assert (found[t].split, found[t].batch, found[t].labels) == (split, place // 7, labels)
            assert found[t].input_ids == own + [0] * (width - len(own))
            assert found[t].attention_mask == [1] * len(own) + [0] * (width - len(own))


def replayed(lines: list) -> set[tuple]:
    log, extract = set(), {}
    for r in sorted(set(lines), key=lambda r: (r.load_id, r.tx_id)):
        before = extract.get(r.tx_id)
        now = (r.rule_based_label, r.description) if r.rule_based_label not in (None, "Other") else None
        if now != before:
            change = "added" if before is None else "removed" if now is None else "changed"
            log.add((r.load_id, r.tx_id, change, *(now or (None, None))))
        extract[r.tx_id] = now
    return log


def test_change_log_is_the_same_in_one_run_or_several(spark, sf0001, tmp_path):
    lines = read_ledger_lines(spark, sf0001)
    loads = sorted(r[0] for r in lines.select("load_id").distinct().collect())
    # Made-up restatements for the test: into 'Other', and back with an empty text.
    base = lines.where("rule_based_label = 'Fuel'").orderBy("tx_id").first().asDict()
    extra = [{**base, "load_id": loads[-1] + 1, "rule_based_label": "Other"},
             {**base, "load_id": loads[-1] + 2, "description": None},
             {**base, "load_id": loads[-1] + 3, "description": None, "amount": None}]
    everything = lines.unionByName(spark.createDataFrame(extra, LEDGER_LINES))
    expected = replayed(everything.select("load_id", "tx_id", "rule_based_label", "description").collect())

    folder, cuts = str(tmp_path), [loads[len(loads) // 2], loads[-1] + 1, loads[-1] + 3]
    for start, end in zip([-1, *cuts], cuts):
        everything.where(F.col("load_id").between(start + 1, end)).write.mode("append").parquet(
            f"{folder}/ledger_lines.parquet")
        log = training_data.extract_change_log(spark, folder, f"{folder}/several")
    assert {tuple(r) for r in log.collect()} == expected and log.count() == len(expected)
    once = training_data.extract_change_log(spark, folder, f"{folder}/once")
    assert {tuple(r) for r in once.collect()} == expected
    stored = sorted(p.name for p in (tmp_path / "several").rglob("attempt=*"))
    assert training_data.extract_change_log(spark, folder, f"{folder}/several").count() == len(expected)
    assert sorted(p.name for p in (tmp_path / "several").rglob("attempt=*")) == stored
    kept = training_data.maintained_extract(spark, folder, f"{folder}/several").read().where("change <> 'removed'")
    pool = training_data.labelled_extract_cache(spark, folder).collect()
    assert {tuple(r) for r in kept.select("tx_id", "label_string", "text").collect()} == {tuple(r) for r in pool}


def test_an_unchanged_export_is_not_written_again(spark, sf0001, tmp_path):
    root = str(tmp_path / "export")
    first = training_data.split_export(spark, sf0001, root).count()
    stored = list((tmp_path / "export").iterdir())
    assert training_data.split_export(spark, sf0001, root).count() == first
    assert list((tmp_path / "export").iterdir()) == stored
    training_data.split_export(spark, sf0001, root, seed=1)
    assert len(list((tmp_path / "export").iterdir())) == 2
