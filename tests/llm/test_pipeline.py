"""Pipeline stages and corpus jobs on small odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerlab.llm import jobs

COLUMNS = "doc_id long, text string, lang string, source string, quality string, full string, epoch string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # All texts are made up for the test.
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    prose = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(30)]
    texts = [*prose, prose[0], prose[0], None, "", " \n", "short text", "ha " * 300]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"src{i % 3}", "mine", "old", "first")
            for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[3]], COLUMNS).write.parquet(f"{path}/documents.parquet")
    items = [(1, prose[5]), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    last = list(stages)[-1]
    for name, stage in stages.items():
        out = stage(spark, docs, folder)
        none = stage(spark, docs.limit(0), folder)
        assert none.count() == 0 and none.columns == out.columns
        if name != last:
            assert out.columns == docs.columns
            assert {(r.quality, r.full, r.epoch) for r in out.collect()} == {("mine", "old", "first")}
    kept = [r.doc_id for r in stages["near duplicates"](spark, docs, folder).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and not {30, 31} & set(kept)
    clean = {r.doc_id for r in stages["benchmark decontamination"](spark, docs, folder).collect()}
    assert 5 not in clean and {4, 6, 32, 33} <= clean


@pytest.mark.parametrize("job", [
    jobs.pseudonymised_documents, jobs.near_duplicate_documents, jobs.document_shards, jobs.document_likelihoods,
    jobs.document_quality_votes, jobs.document_quality_scores, jobs.encoded_documents])
def test_every_document_has_its_row(spark, folder, job):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(37), 3])


def test_mix_and_shards_of_odd_rows(spark, folder):
    mixed = jobs.mixed_documents(spark, folder)
    assert {r.epoch for r in mixed.collect()} <= {0, 1, 2, 3} and mixed.count() > 0
    assert jobs.training_sequences(spark, folder).count() > 0
