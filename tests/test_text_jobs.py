"""Normalized-text jobs against pandas brute force over the current lines."""

from __future__ import annotations

import collections
import math
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types

from ledgerlab.functions.text import normalize_description
from ledgerlab.plans import quality, reports, training_data
from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def current(folder):
    frame = brute.read(folder, brute.CURRENT_SQL)
    frame["text_norm"] = [brute.normalize(t if isinstance(t, str) else None) for t in frame["description"]]
    frame["label"] = frame["rule_based_label"].where(frame["rule_based_label"].notna(), None)
    return frame


def test_normalization_laws():
    # Made-up merchant texts for the test.
    assert normalize_description("  Café   OLÉ ") == "cafe ole"
    assert normalize_description("Café Olé") == "cafe ole"
    assert normalize_description("   ") == ""
    assert normalize_description(None) is None
    for text in ["Crème Brûlée 12", "ÆØÅ ł", "tab\tand\nnewline", "Éclair"]:
        once = normalize_description(text)
        assert normalize_description(once) == once
        assert normalize_description(text.upper()) == normalize_description(text.lower())


def test_normalized_descriptions(spark, folder, current):
    got = {r.tx_id: r.text_norm for r in quality.normalized_descriptions(spark, folder).collect()}
    assert got == dict(zip(current["tx_id"], current["text_norm"]))


def _pool(current):
    return current[current["label"].notna() & (current["label"] != "Other")]


def test_rule_label_conflicts(spark, folder, current):
    pool = _pool(current)
    pool = pool[pool["text_norm"].notna() & (pool["text_norm"] != "")]
    want = {}
    for text, group in pool.groupby("text_norm"):
        labels = sorted(set(group["label"]))
        if len(labels) >= 2:
            want[text] = (labels, len(group))
    got = {r.text_norm: (list(r.labels), r.lines) for r in quality.rule_label_conflicts(spark, folder).collect()}
    assert got == want


def test_description_majority_suggest(spark, folder, current):
    pool = _pool(current)
    pool = pool[pool["text_norm"].notna() & (pool["text_norm"] != "")]
    best = {}
    for text, group in pool.groupby("text_norm"):
        counts = collections.Counter(group["label"])
        label = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        best[text] = (label, len(group), counts[label] / len(group))
    others = current[(current["label"] == "Other") & current["text_norm"].isin(best.keys())]
    want = {tx: (t, *best[t]) for tx, t in zip(others["tx_id"], others["text_norm"])}
    got = {r.tx_id: (r.text_norm, r.suggested_label, r.support, r.agreement)
           for r in quality.description_majority_suggest(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert got[k][3] == pytest.approx(want[k][3])


def test_top_descriptions_by_spend(spark, folder, current):
    lines = current[current["label"].isin(["Groceries", "Takeaway/Fastfood", "Cafe", "Fuel", "Health/Pharmacy"])
                    & current["text_norm"].notna() & (current["text_norm"] != "")]
    got = collections.defaultdict(list)
    for r in reports.top_descriptions_by_spend(spark, folder).collect():
        got[r.category].append((r.rank, r.text_norm, float(r.spend), r.lines))
    for category, group in lines.groupby("label"):
        per_text = []
        for text, g in group.groupby("text_norm"):
            spend = -sum(float(a) for a in g["amount"] if a is not None and not (isinstance(a, float) and math.isnan(a))
                         and a < 0)
            per_text.append((text, round(spend, 2) + 0.0, len(g)))
        per_text.sort(key=lambda t: (-t[1], t[0].encode("utf-8")))
        want = [(i + 1, t, s, n) for i, (t, s, n) in enumerate(per_text[:20])]
        assert sorted(got[category]) == want


def test_split_text_overlap(spark, folder):
    split = training_data.split_pool(spark, folder).toPandas()
    split["text_norm"] = [brute.normalize(t) for t in split["text"]]
    split = split[split["text_norm"].notna() & (split["text_norm"] != "")]
    train = split[split["split"] == "train"]
    want = {}
    for _, row in split[split["split"] == "test"].iterrows():
        matches = train[train["text_norm"] == row["text_norm"]]
        if len(matches):
            want[row["tx_id"]] = (row["text_norm"], len(matches), bool((matches["label_string"] == row["label_string"]).any()))
    got = {r.tx_id: (r.text_norm, r.train_matches, r.same_label)
           for r in training_data.split_text_overlap(spark, folder).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, folder, current):
    dated = current[current["tx_date"].notna()].copy()
    dated["month"] = [d.strftime("%Y-%m") for d in dated["tx_date"]]
    rows = {r.timebucket: r for r in reports.approx_distinct_descriptions_by_month(spark, folder).collect()}
    assert len(rows) == dated["month"].nunique()
    for month, group in dated.groupby("month"):
        exact = group["text_norm"].loc[lambda s: s.notna() & (s != "")].nunique()
        assert rows[month].lines == len(group)
        assert abs(rows[month].distinct_est - exact) <= 0.05 * exact


def test_approx_quantiles_rank_within_one_percent(spark, folder, current):
    cats = ["Groceries", "Takeaway/Fastfood", "Cafe", "Fuel", "Health/Pharmacy"]
    rows = {r.category: r for r in reports.approx_amount_quantiles(spark, folder).collect()}
    for category in cats:
        spends = sorted(-float(a) for a in current[current["label"] == category]["amount"]
                        if a is not None and not (isinstance(a, float) and math.isnan(a)) and a < 0)
        if not spends:
            assert category not in rows
            continue
        n = len(spends)
        row = rows[category]
        assert row.lines == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in spends
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(spends) if s == value]
            assert min(abs(r - target) for r in ranks) <= slack


def test_rule_candidates(spark, folder, current):
    split = {r.tx_id: r.split for r in training_data.train_test_split(spark, folder).collect()}
    seen = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    for tx, text, label in zip(current["tx_id"], current["text_norm"], current["label"]):
        part = "other" if label == "Other" else split.get(tx)
        for word in set((text or "").split()) if part else ():
            seen[word][part][label] += 1
    want = {}
    for word, parts in seen.items():
        lines, tested = sum(parts["train"].values()), sum(parts["test"].values())
        label, top = min(parts["train"].items(), key=lambda kv: (-kv[1], kv[0]), default=(None, 0))
        if lines >= 5 and top / lines >= 0.9:
            want[word] = (word, label, lines, top / lines, tested, parts["test"][label] / tested if tested else None,
                          parts["other"]["Other"])
    rows = quality.rule_candidates(spark, folder, min_lines=5, min_precision=0.9).collect()
    assert len(rows) == len(want) > 0 and {r.word: tuple(r) for r in rows} == want


def test_keyword_rules_label_other_lines(spark, folder, current):
    rules = {r.word: r for r in quality.rule_candidates(spark, folder, min_lines=3, min_precision=0.6).collect()}
    want = {}
    for tx, text, label in zip(current["tx_id"], current["text_norm"], current["label"]):
        hits = [rules[w] for w in set((text or "").split()) & rules.keys()] if label == "Other" else []
        if hits:
            best = min(hits, key=lambda r: (-Fraction(round(r.precision * r.lines), r.lines), -r.lines, r.word))
            want[tx] = (tx, best.word, best.label, len(hits), len({r.label for r in hits}) > 1)
    rows = quality.keyword_rules_apply(spark, folder, min_lines=3, min_precision=0.6).collect()
    assert len(rows) == len(want) > 0 and {r.tx_id: tuple(r) for r in rows} == want


def test_shares_are_ordered_exactly(spark):
    # Neighbouring fractions that are equal as floating-point numbers.
    n = 999_999_999
    rows = spark.createDataFrame([(n - 1, n), (n - 2, n - 1), (2, 4), (1, 2)], "a long, b long")
    first, second, half, same = (r[0] for r in rows.select(quality.exact_share(F.col("a"), F.col("b"))).collect())
    assert first > second > half == same


def test_custom_text_preparation(spark, folder, current):
    rows = {r.tx_id: (r.label_string, r.text, r.numbers) for r in training_data.custom_text_preparation(
        spark, folder).collect()}
    want = {}
    for tx, label, text in zip(_pool(current)["tx_id"], _pool(current)["label"], _pool(current)["description"]):
        text = text if isinstance(text, str) else None
        want[tx] = (label, text and re.sub("[0-9]+", "#", text), len(re.findall("[0-9]+", text or "")))
    assert rows == want
    lengths = types.StructType([types.StructField("size", types.IntegerType())])
    sized = training_data.custom_text_preparation(spark, folder, lambda b: {"size": [len(t or "") for t in b["text"]]},
                                                  lengths)
    assert sized.columns == ["tx_id", "label_string", "text", "size"] and sized.count() == len(want)
    with pytest.raises(Exception, match="[Ll]ength"):
        training_data.custom_text_preparation(spark, folder, lambda b: {"size": [1] * (len(b) + 1)}, lengths)


def test_uncovered_descriptions(spark, folder, current):
    others = current[(current["label"] == "Other")]
    texts = others[others["text_norm"].notna() & (others["text_norm"] != "")]
    rows = []
    for text, g in texts.groupby("text_norm"):
        spend = -sum(float(a) for a in g["amount"] if a is not None and not (isinstance(a, float) and math.isnan(a))
                     and a < 0)
        rows.append((text, len(g), round(spend, 2) + 0.0))
    rows.sort(key=lambda t: (-t[1], t[0].encode("utf-8")))
    want = [(i + 1, t, n, s, n / len(others)) for i, (t, n, s) in enumerate(rows[:50])]
    got = [(r.rank, r.text_norm, r.lines, float(r.spend), r.share_of_other)
           for r in quality.uncovered_descriptions(spark, folder).orderBy("rank").collect()]
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
