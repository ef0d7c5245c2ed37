"""Groups of alike texts against all pairs, and what decisions spread to them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

from ledgerlab.functions.text import normalize_description
from ledgerlab.operators import groups
from ledgerlab.plans import review_groups
from ledgerlab.sources.tables import read_label_decisions, read_ledger_lines


def alike(a: set, b: set, share: Fraction) -> bool:
    common = len(a & b)
    return common * share.denominator >= (len(a) + len(b) - common) * share.numerator


def components(nodes: list, links: list[tuple]) -> dict:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def test_similar_sets_equal_all_pairs(spark):
    rng = random.Random(2)
    sets = {i: rng.sample("abcdefgh", rng.randrange(1, 8)) for i in range(120)}
    table = spark.createDataFrame(list(sets.items()), "set_id long, words array<string>")
    for share in (0.8, 0.5, 1.0):
        expected = {(a, b) for a in sets for b in sets
                    if a < b and alike({*sets[a]}, {*sets[b]}, Fraction(repr(share)))}
        found = [tuple(r) for r in groups.similar_sets(table, share).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_group_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    sets = {i: rng.sample("abcdefghijklmnopqrst", rng.choice((3, 4, 5, 5, 6, 9, 10, 15, 16, 18))) for i in range(150)}
    sets |= {200 + i: [*sets[i], f"new{i}"] for i in range(60)} | {300 + i: sets[i][1:] for i in range(60)}
    table = spark.createDataFrame(list(sets.items()), "set_id long, words array<string>")
    for share in (0.8, 0.5, 1.0):
        alikes = [(a, b) for a in sets for b in sets if a < b and alike({*sets[a]}, {*sets[b]}, Fraction(repr(share)))]
        found = [tuple(r) for r in groups.group_links(table, share).collect()]
        assert len(found) == len(set(found)) and set(found) <= set(alikes)
        assert components(list(sets), found) == components(list(sets), alikes)


def test_sets_around_common_words_take_few_links(spark):
    common = list("abcdefgh")
    table = spark.createDataFrame([(i, [*common, f"own{i}"]) for i in range(400)], "set_id long, words array<string>")
    links = [tuple(r) for r in groups.group_links(table).collect()]
    assert len(links) == 399 and set(components(list(range(400)), links).values()) == {0}


def test_connected_groups_of_a_chain_take_few_rounds(spark, monkeypatch):
    rounds = []
    key = groups.content_key
    monkeypatch.setattr(groups, "content_key", lambda df: rounds.append(1) or key(df))
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1003, 1001), (1000, 1000)]
    found = groups.connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()
    assert dict(found) == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 1003: 1000} and len(found) == 304
    assert len(rounds) <= 12
    assert groups.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def current(spark, folder) -> dict:
    lines = {}
    for r in read_ledger_lines(spark, folder).collect():
        if r.tx_id not in lines or r.load_id > lines[r.tx_id].load_id:
            lines[r.tx_id] = r
    return lines


def test_review_groups_and_spread_decisions_equal_brute_force(spark, sf0001):
    lines = current(spark, sf0001)
    words = {t: frozenset(w for w in (normalize_description(r.description) or "").split()
                          if not any(c in "0123456789" for c in w))
             for t, r in lines.items() if r.rule_based_label == "Other"}
    first = {}
    for t in sorted(words):
        first.setdefault(words[t], t)
    sets = [s for s in first if s]
    share = Fraction(4, 5)
    links = [(first[a], first[b]) for i, a in enumerate(sets) for b in sets[:i]
             if not a.isdisjoint(b) and alike(a, b, share)]
    least = components(list(first.values()), links)
    expected = {t: least[first[w]] if w else t for t, w in words.items()}
    sizes = Counter(expected.values())
    found = review_groups.review_groups(spark, sf0001).collect()
    assert {r.tx_id: (r.group_id, r.group_lines) for r in found} == {t: (g, sizes[g]) for t, g in expected.items()}
    assert len(found) == len(words)

    latest = {}
    for r in read_label_decisions(spark, sf0001).collect():
        if r.tx_id not in latest or r.seq > latest[r.tx_id][0]:
            latest[r.tx_id] = (r.seq, r.label)
    labels = {r.rule_based_label for r in lines.values()} - {None, "Other"}
    votes = defaultdict(Counter)
    for t, (_, label) in latest.items():
        if t in expected and label in labels:
            votes[expected[t]][label] += 1
    best = {g: min(v.items(), key=lambda kv: (-kv[1], kv[0])) for g, v in votes.items()}
    spread = {t: (g, best[g][0], votes[g].total(), best[g][1] / votes[g].total())
              for t, g in expected.items() if t not in latest and g in best}
    assert {r.tx_id: tuple(r)[1:] for r in review_groups.group_decision_spread(spark, sf0001).collect()} == spread
