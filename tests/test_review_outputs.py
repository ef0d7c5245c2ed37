"""The tables review_session_apply writes next to its result."""

from __future__ import annotations

from ledgerlab.plans import reference_sql, review
from ledgerlab.session import work_dir
from ledgerlab.sources.datasets import latest_attempt, load_dataset


def test_scorer_quarantine_holds_every_failing_distinct_row(spark, odd):
    from ledgerlab.plans import evaluation

    counts = evaluation.score_output_validation(spark, odd).collect()
    quarantine = load_dataset(spark, latest_attempt(spark, work_dir(spark) + "/tables/scorer_output_quarantine"))
    rows = quarantine.collect()
    assert all(len(r.reasons) > 0 for r in rows)
    assert len({(r.run_id, r.epoch, r.tx_id) for r in rows}) == len(rows)
    per_run = {}
    for r in rows:
        for reason in r.reasons:
            per_run[(r.run_id, reason)] = per_run.get((r.run_id, reason), 0) + 1
    for c in counts:
        for reason in ("null_logits", "bad_length", "missing_tx", "epoch_out_of_range", "test_label_outside",
                       "predict_not_other"):
            assert getattr(c, reason) == per_run.get((c.run_id, reason), 0)


def test_queue_pages_are_slices_of_the_queue(spark, sf001):
    queue = [tuple(r) for r in review.review_queue(spark, sf001).orderBy("position").collect()]
    first = [tuple(r) for r in review.review_queue_page(spark, sf001, size=7).orderBy("position").collect()]
    assert first == queue[:7]
    after = queue[9][1]
    page = [tuple(r) for r in review.review_queue_page(spark, sf001, after_tx_id=after, size=5)
            .orderBy("position").collect()]
    assert page == queue[10:15]
