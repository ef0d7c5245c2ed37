"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.functions.scores import argmax_first, has_tie, softmax, top_probability
from ledgerlab.operators.batches import map_batches
from ledgerlab.operators.current import current_lines, current_with_history
from ledgerlab.operators.metrics import weighted_f1
from ledgerlab.operators.pools import encode_labels, label_dictionary, labelled_pool, unlabelled_pool
from ledgerlab.operators.ranking import global_position
from ledgerlab.operators.report import monthly_category_spend, report_order
from ledgerlab.operators.review import apply_decisions, merge_corrections
from ledgerlab.operators.sampling import holdout_size, train_test_split
from ledgerlab.sources.datasets import cached_dataset, new_attempt
from ledgerlab.sources.tables import LEDGER_LINES, SchemaMismatch, read_table

# Made-up transactions for the test: NULLs, refunds, a month boundary and letter case.
EDGE = [
    (1, "2022-06-30", "FRESH MART 12", "-40.10", "Groceries"),
    (2, "2022-06-01", "FRESH MART REFUND", "10.00", "Groceries"),
    (3, "2022-07-01", "FRESH MART 12", "-25.00", "Groceries"),
    (4, "2022-07-02", "Café Olé", "-4.50", "Cafe"),
    (5, "2022-07-03", "Café Olé", None, "Cafe"),
    (6, "2022-07-04", "PUMP 7", None, "Fuel"),
    (7, None, "PUMP 7", "-60.00", "Fuel"),
    (8, "2022-07-05", "POWER CO", "-99.00", "Utilities"),
    (9, "2022-07-06", "CORNER DELI", "-8.00", "Other"),
    (10, "2022-07-07", "", "-1.00", "Other"),
    (11, "2022-07-08", "UNKNOWN", "-2.00", None),
    (12, "2022-07-09", None, "-3.00", "other"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, 1, 1, dt.date.fromisoformat(d) if d else None, dt.datetime(2022, 8, 1), desc,
             Decimal(a) if a else None, label) for i, d, desc, a, label in EDGE]
    return spark.createDataFrame(rows, LEDGER_LINES)


def test_report_on_edge_rows(edge):
    report = monthly_category_spend(edge).orderBy(*report_order()).collect()
    got = [(r.timebucket, r.category, r.amount, r.transactions) for r in report]
    assert got == [
        ("2022-07", "Groceries", Decimal("-25.00"), 1),
        ("2022-07", "Fuel", None, 1),
        ("2022-07", "Cafe", Decimal("-4.50"), 2),
        ("2022-06", "Groceries", Decimal("-30.10"), 2),
        (None, "Fuel", Decimal("-60.00"), 1),
    ]


def test_pools_and_dictionary_on_edge_rows(edge):
    assert sorted(r.tx_id for r in labelled_pool(edge).collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 12]
    assert sorted(r.tx_id for r in unlabelled_pool(edge).collect()) == [9, 10]
    pool = labelled_pool(edge).select("tx_id", F.col("rule_based_label").alias("label_string"))
    ids = {r.label_string: r.label_id for r in label_dictionary(pool).collect()}
    assert ids == {"Groceries": 0, "Cafe": 1, "Fuel": 2, "Utilities": 3, "other": 4}


def test_encode_unknown_label_raises(spark, edge):
    pool = labelled_pool(edge).select("tx_id", F.col("rule_based_label").alias("label_string"))
    dictionary = label_dictionary(pool.where(F.col("label_string") != "other"))
    with pytest.raises(Exception, match="outside the dictionary"):
        encode_labels(pool, dictionary).collect()


def test_current_versions_and_history(spark):
    base = dict(account_id=1, tx_date=dt.date(2022, 1, 1), posted_at=dt.datetime(2022, 1, 2), amount=Decimal("1.00"))
    rows = [dict(tx_id=1, load_id=5, description="PENDING A", rule_based_label="Other", **base),
            dict(tx_id=1, load_id=9, description="A", rule_based_label="Cafe", **base),
            dict(tx_id=1, load_id=9, description="A", rule_based_label="Cafe", **base),
            dict(tx_id=2, load_id=3, description=None, rule_based_label=None, **base)]
    df = spark.createDataFrame(pd.DataFrame(rows)[LEDGER_LINES.fieldNames()], LEDGER_LINES)
    cur = {r.tx_id: r for r in current_with_history(df).collect()}
    assert (cur[1].load_id, cur[1].description, cur[1].versions, cur[1].lines) == (9, "A", 2, 3)
    assert (cur[2].load_id, cur[2].description, cur[2].versions, cur[2].lines) == (3, None, 1, 1)
    slim = current_lines(df, ["rule_based_label"]).collect()
    assert sorted((r.tx_id, r.rule_based_label) for r in slim) == [(1, "Cafe"), (2, None)]


def test_argmax_softmax_and_ties(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([1000.0, 999.0, 0.0],), ([0.0, 0.0, 0.0],)], "l array<double>")
    rows = df.select(argmax_first("l").alias("c"), top_probability("l").alias("s"), has_tie("l").alias("t"),
                     softmax("l").alias("p")).collect()
    assert [r.c for r in rows] == [1, 0, 0]
    assert [round(r.s, 6) for r in rows] == [0.468311, 0.731059, 0.333333]
    assert [r.t for r in rows] == [True, False, True]
    for r in rows:
        assert sum(r.p) == pytest.approx(1.0, abs=1e-12)


def test_weighted_f1_example(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    row = weighted_f1(df, "label", "prediction").collect()[0]
    assert row.weighted_f1 == pytest.approx(0.5)
    assert row.examples == 6


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_position_matches_row_number(spark, partitions):
    # A heavily repeated leading value: a third of the rows share score 0.5.
    rows = [(i, 0.5 if i % 3 == 0 else (i * 7919 % 1000) / 1000.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "tx_id long, score double").repartition(partitions)
    got = {r.tx_id: r.position for r in global_position(df, [F.col("score"), F.col("tx_id")]).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {tx: i + 1 for i, (tx, _) in enumerate(ordered)}


def test_split_sizes_exact_and_partition_independent(spark):
    assert holdout_size(30, 0.1) == 3
    assert holdout_size(31, 0.1) == 4
    df = spark.createDataFrame([(i,) for i in range(1, 1001)], "tx_id long")
    a = {r.tx_id: (r.position, r.split) for r in train_test_split(df.repartition(1)).collect()}
    b = {r.tx_id: (r.position, r.split) for r in train_test_split(df.repartition(7)).collect()}
    assert a == b
    assert sum(s == "test" for _, s in a.values()) == 100
    import hashlib
    order = sorted(range(1, 1001), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert [tx for tx, _ in sorted(a.items(), key=lambda kv: kv[1][0])] == order


def test_decisions_apply_and_merge(spark):
    universe = spark.createDataFrame(
        [(1, "A", "Cafe", 0.9, ["Cafe", "Fuel"]), (2, "B", "Fuel", 0.6, ["Cafe", "Fuel"]),
         (3, "C", "Cafe", 0.4, ["Cafe", "Fuel"])],
        "tx_id long, description string, suggested_label string, score double, labels array<string>")
    # Made-up reviewer decisions: a later NULL accepts the suggestion; a later label wins.
    valid = spark.createDataFrame(
        [(1, 1, "Fuel", 7), (1, 2, None, 8), (2, 1, None, 7), (2, 3, "Cafe", 9)],
        "tx_id long, seq long, label string, reviewer_id long")
    applied = {r.tx_id: r for r in apply_decisions(universe, valid).collect()}
    assert (applied[1].label_string, applied[1].source, applied[1].reviewer_id) == ("Cafe", "suggestion", 8)
    assert (applied[2].label_string, applied[2].source) == ("Cafe", "reviewer")
    assert (applied[3].label_string, applied[3].source, applied[3].decided) == ("Other", "none", False)
    table = spark.createDataFrame([(1, "Other"), (2, "Other"), (3, "Other"), (4, "Fuel")],
                                  "tx_id long, rule_based_label string")
    once = merge_corrections(table, apply_decisions(universe, valid))
    twice = merge_corrections(once.drop("label_source"), apply_decisions(universe, valid))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 4


def test_cached_dataset_reuse_refresh_and_interrupted(spark, tmp_path):
    root = str(tmp_path / "extract")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "n int")

    assert cached_dataset(spark, root, build).collect()[0].n == 1
    assert cached_dataset(spark, root, build).collect()[0].n == 1
    assert len(calls) == 1
    os.makedirs(new_attempt(root))
    assert cached_dataset(spark, root, build).collect()[0].n == 1
    assert cached_dataset(spark, root, build, refresh=True).collect()[0].n == 2


def test_read_table_rejects_mistyped_and_missing_columns(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "x")], "piece_id string, piece string").write.parquet(folder + "/wordpiece_vocab.parquet")
    with pytest.raises(SchemaMismatch, match="piece_id"):
        read_table(spark, folder, "wordpiece_vocab")
    spark.createDataFrame([("x",)], "piece string").write.parquet(folder + "/other.parquet")
    with pytest.raises(SchemaMismatch, match="missing column piece_id"):
        read_table(spark, folder, "other", schema=T.StructType([T.StructField("piece_id", T.IntegerType())]))


def test_map_batches_adds_and_replaces(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string")
    out = map_batches(df, lambda pdf: {"text": pdf["text"].str.upper(), "n": pdf["id"] * 10},
                      T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.LongType())]))
    assert out.columns == ["id", "text", "n"]
    assert sorted(out.collect()) == [(1, "A", 10), (2, "B", 20)]


def test_weighted_f1_agrees_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    pairs = [((i * 7) % 5, (i * 3) % 4) for i in range(200)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    ours = weighted_f1(df, "label", "prediction").collect()[0].weighted_f1
    theirs = MulticlassClassificationEvaluator(metricName="f1").evaluate(
        df.select(F.col("label").cast("double"), F.col("prediction").cast("double")))
    assert ours == pytest.approx(theirs, rel=1e-12)


def test_pad_sequences_per_group_and_whole_table(spark):
    from ledgerlab.operators.padding import pad_sequences

    df = spark.createDataFrame([(1, "a", [2, 5, 3]), (2, "a", [2, 3]), (3, "b", [2, 9, 9, 9, 3])],
                               "tx_id long, split string, input_ids array<int>")
    per_group = {r.tx_id: (list(r.input_ids), list(r.attention_mask))
                 for r in pad_sequences(df, by=("split",)).collect()}
    assert per_group == {1: ([2, 5, 3], [1, 1, 1]), 2: ([2, 3, 0], [1, 1, 0]), 3: ([2, 9, 9, 9, 3], [1] * 5)}
    whole = {r.tx_id: list(r.input_ids) for r in pad_sequences(df.repartition(3)).collect()}
    assert whole[2] == [2, 3, 0, 0, 0] and all(len(v) == 5 for v in whole.values())


def test_labels_classes_suggestion_and_queue_page(spark, edge):
    from ledgerlab.functions.scores import suggested_label
    from ledgerlab.operators.pools import class_count, distinct_labels
    from ledgerlab.operators.review import queue_page

    pool = labelled_pool(edge).select("tx_id", F.col("rule_based_label").alias("label_string"))
    assert sorted(r.label_string for r in distinct_labels(pool).collect()) == [
        "Cafe", "Fuel", "Groceries", "Utilities", "other"]
    assert class_count(label_dictionary(pool)) == 5
    scored = spark.createDataFrame([(1, ("Cafe", 0.7))], "tx_id long, classification struct<label:string,score:double>")
    assert scored.select(suggested_label().alias("s")).first().s == "Cafe"
    queue = spark.createDataFrame([(i,) for i in range(1, 101)], "tx_id long").repartition(4)
    assert [r.tx_id for r in queue_page(queue, size=3).collect()] == [1, 2, 3]
    assert [r.tx_id for r in queue_page(queue, after_tx_id=98, size=5).collect()] == [99, 100]


def test_decoding_inverts_encoding(spark, edge):
    from ledgerlab.operators.pools import decode_labels

    pool = labelled_pool(edge).select("tx_id", F.col("rule_based_label").alias("label_string"))
    dictionary = label_dictionary(pool)
    round_trip = decode_labels(encode_labels(pool, dictionary), dictionary, label_id="labels", out="back")
    rows = round_trip.collect()
    assert len(rows) == pool.count()
    assert all(r.back == r.label_string for r in rows)
