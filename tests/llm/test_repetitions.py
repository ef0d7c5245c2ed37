"""Periodic runs against a search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerlab.llm import jobs, repetitions

ROW = "doc_id long, text string, runs string, _best string"


def all_runs(x: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for start in range(len(x)):
        for period in range(1, len(x) - start):
            if start and x[start - 1] == x[start - 1 + period]:
                continue
            end = start + period
            while end < len(x) and x[end] == x[end - period]:
                end += 1
            part = x[start:end]
            smallest = next(q for q in range(1, len(part) + 1) if part[q:] == part[:len(part) - q])
            if len(part) >= max(min_length, min_exponent * period) and smallest == period:
                found.append((start, len(part), period))
    return found


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(7)
    for _ in range(1500):
        x = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(40))]
        if len(x) > 8 and rng.random() < 0.5:
            first, period = rng.randrange(len(x) // 2), rng.randrange(1, 6)
            x[first:] = [x[first + i % period] for i in range(len(x) - first)]
        limits = rng.choice([(6, 4), (6, 2), (1, 2), (4, 3)])
        assert repetitions.find_runs(np.array(x, np.int64), *limits) == all_runs(x, *limits)
    with pytest.raises(ValueError):
        repetitions.find_runs(np.zeros(9, np.int64), 6, 1)


def test_collapsed_texts_and_digests_on_odd_rows(spark):
    # All texts are made up for the test.
    texts = {0: "say " + "ha " * 6 + "now", 1: None, 2: " \n\t ", 3: "a b " * 4 + "c", 4: "x", 5: "a b " * 4 + "c",
             6: "no\xa0break " * 5, 7: "one two three " * 4000}
    docs = spark.createDataFrame([(i, t, "old", "old") for i, t in texts.items()], ROW)
    out = {r.doc_id: r for r in repetitions.collapse_runs(docs).collect()}
    assert (out[0].collapsed, [tuple(r) for r in out[0].runs]) == ("say ha now", [(1, 6, 1)])
    assert (out[1].collapsed, out[1].runs, out[2].collapsed, out[4].collapsed) == ("", [], "", "x")
    assert out[3].collapsed == out[5].collapsed == "a b c" and out[3]["_best"] == "old"
    assert out[6].collapsed == "no\xa0break no\xa0break no\xa0break no\xa0break no\xa0break"  # too short for a run
    assert out[7].collapsed == "one two three"
    assert repetitions.collapse_runs(docs.limit(0)).count() == 0
    rows = {r.doc_id: r for r in jobs.run_digests(docs.select("doc_id", "text")).collect()}
    assert tuple(rows[3])[1:6] == (1, 0, 8, 2, 4000) and rows[3].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert tuple(rows[1])[1:6] == (0, None, None, None, None)
    assert rows[1].runs_sha256 == rows[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_the_run_with_most_periods_is_reported(spark):
    # Made up: runs of 4, 6.5 and 6.5 periods; the earlier of the last two counts.
    text = "a b c " * 4 + "x " + "d e " * 6 + "d y " + "f g " * 6 + "f"
    row = jobs.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 13, 13, 2, 6500)
