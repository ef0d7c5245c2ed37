"""A table kept in buckets: what is written, what is read back, and what a cut-short write leaves."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("tx_id", T.LongType()), T.StructField("load_id", T.LongType()),
                       T.StructField("note", T.StringType())])


def test_one_new_decision_rewrites_one_bucket(spark, sf0001, tmp_path):
    from ledgerlab.plans import review

    for name in os.listdir(sf0001):
        if name != "label_decisions.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    decisions = spark.read.parquet(f"{sf0001}/label_decisions.parquet")
    decisions.write.parquet(f"{tmp_path}/label_decisions.parquet")
    root = str(tmp_path / "table")
    merged = review.corrections_writeback_merge(spark, str(tmp_path), output_root=root)
    stored = os.listdir(root)
    review.corrections_writeback_merge(spark, str(tmp_path), output_root=root)
    assert os.listdir(root) == stored
    undecided = review.pending_reviews(spark, str(tmp_path)).orderBy("tx_id").first()
    # A made-up decision for the test.
    new = decisions.limit(1).select(F.lit(-1).cast("long").alias("decision_id"), F.lit(undecided.tx_id).alias("tx_id"),
                                    F.lit(1).cast("long").alias("seq"), F.lit("Fuel").alias("label"), "reviewer_id",
                                    "decided_at")
    new.write.mode("append").parquet(f"{tmp_path}/label_decisions.parquet")
    before = {r.tx_id: r.rule_based_label for r in merged.collect()}
    after = {r.tx_id: r for r in review.corrections_writeback_merge(spark, str(tmp_path), output_root=root).collect()}
    assert [t for t in after if after[t].rule_based_label != before[t]] == [undecided.tx_id]
    assert after[undecided.tx_id].label_source == "review" and len(before) == len(after)
    last = sorted(n for n in os.listdir(root) if n not in stored)
    assert len(last) == 1 and len([n for n in os.listdir(f"{root}/{last[0]}/rows") if "=" in n]) == 1
