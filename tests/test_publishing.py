"""Published model runs, the catalog database, fine-tuning and cross-validated labels."""

from __future__ import annotations

import pytest

from ledgerlab.plans import model
from tests import brute


def test_fine_tuning_starts_from_the_stored_network(spark, sf001):
    rows = {r.epoch: r for r in model.retargeted_training_run(spark, sf001).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    assert rows[5].weighted_f1 >= 0.90 and rows[5].log_loss < rows[0].log_loss


def test_cross_validated_labels_doubt_few_lines(spark, sf001):
    rows = model.cross_validated_labels(spark, sf001).collect()
    current = brute.read(sf001, brute.CURRENT_SQL)
    pool = current[current["rule_based_label"].notna() & (current["rule_based_label"] != "Other")]
    assert {r.tx_id: r.label_string for r in rows} == dict(zip(pool["tx_id"], pool["rule_based_label"]))
    assert all(r.suspect == (r.predicted_label != r.label_string) and 0 <= r.label_probability <= 1 for r in rows)
    assert sum(r.suspect for r in rows) <= 0.1 * len(rows)


def test_cross_validated_labels_on_irregular_tables(spark, odd):
    rows = model.cross_validated_labels(spark, odd).collect()
    assert {r.predicted_label for r in rows} <= {r.label_string for r in rows}
    assert all(r.suspect is not None and r.label_probability is not None for r in rows)
