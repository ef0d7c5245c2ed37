"""Tokenizer jobs against a plain-Python WordPiece over every current description."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from ledgerlab.functions.wordpiece import WordPiece, Vocabulary
from ledgerlab.plans import tokens
from tests import brute

TABLES = ["sf001", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    ordered, vocab = brute.vocabulary(folder)
    current = brute.read(folder, brute.CURRENT_SQL)
    current["pieces"] = [brute.pieces(t if isinstance(t, str) else None, vocab) for t in current["description"]]
    return ordered, vocab, current


def test_pieces_match_plain_wordpiece(spark, folder, expected):
    _, _, current = expected
    got = {r.tx_id: list(r.pieces) for r in tokens.wordpiece_pieces(spark, folder).collect()}
    want = dict(zip(current["tx_id"], current["pieces"]))
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def test_ids_are_marked_and_truncated(spark, folder, expected):
    ordered, _, current = expected
    index = {p: i for i, p in enumerate(ordered)}
    want = {tx: [index["[CLS]"]] + [index[p] for p in ps][:8] + [index["[SEP]"]]
            for tx, ps in zip(current["tx_id"], current["pieces"])}
    rows = tokens.wordpiece_ids(spark, folder, max_length=10).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert list(r.input_ids) == want[r.tx_id]
        assert r.truncated == (r.n_pieces + 2 > 10)
        assert 2 <= len(r.input_ids) <= 10


def test_padded_ids_share_one_width(spark, folder, expected):
    ordered, _, current = expected
    others = current[current["rule_based_label"] == "Other"]
    width = max(min(len(p), 510) + 2 for p in others["pieces"])
    rows = tokens.padded_ids(spark, folder).collect()
    assert len(rows) == len(others)
    for r in rows:
        assert len(r.input_ids) == width == len(r.attention_mask)
        real = sum(r.attention_mask)
        assert all(i == 0 for i in r.input_ids[real:])
        assert r.input_ids[real - 1] == ordered.index("[SEP]")


def test_unknown_piece_rate(spark, folder, expected):
    _, _, current = expected
    got = {r.label: r for r in tokens.unknown_piece_rate(spark, folder).collect()}
    labels = current["rule_based_label"].where(current["rule_based_label"].notna(), None)
    for key in set(labels):
        group = current[labels.isna()] if key is None else current[labels == key]
        unk = [sum(p == "[UNK]" for p in ps) for ps in group["pieces"]]
        row = got[key]
        assert row.lines == len(group)
        assert row.pieces == sum(len(ps) for ps in group["pieces"])
        assert row.unknown == sum(unk)
        assert row.lines_with_unknown == sum(u > 0 for u in unk)


def test_piece_frequencies(spark, folder, expected):
    ordered, _, current = expected
    pool = current[current["rule_based_label"].notna() & (current["rule_based_label"] != "Other")]
    occ = collections.Counter(p for ps in pool["pieces"] for p in ps)
    lines = collections.Counter(p for ps in pool["pieces"] for p in set(ps))
    rows = tokens.piece_frequencies(spark, folder).collect()
    assert len(rows) == len(ordered)
    for r in rows:
        assert r.occurrences == occ.get(r.piece, 0)
        assert r.lines == lines.get(r.piece, 0)


def test_vocabulary_coverage(spark, folder, expected):
    _, vocab, current = expected
    kinds = collections.Counter()
    distinct = collections.defaultdict(set)
    for text in current["description"]:
        for w in brute.words(text if isinstance(text, str) else None):
            ps = brute.word_pieces(w, vocab)
            kind = "unknown" if ps == ["[UNK]"] else ("whole" if w in vocab else "split")
            kinds[kind] += 1
            distinct[kind].add(w)
    rows = {r.kind: r for r in tokens.vocabulary_coverage(spark, folder).collect()}
    assert set(rows) == {"whole", "split", "unknown"}
    total = sum(kinds.values())
    for kind, row in rows.items():
        assert row.occurrences == kinds[kind]
        assert row.distinct_words == len(distinct[kind])
        assert row.share == pytest.approx(kinds[kind] / total)


def test_token_length_profile(spark, folder, expected):
    _, _, current = expected
    pool = current[current["rule_based_label"].notna() & (current["rule_based_label"] != "Other")]
    runs = brute.read(folder, "SELECT run_id, max_length FROM model_runs")
    rows = tokens.token_length_profile(spark, folder).collect()
    assert len(rows) == len(runs) * pool["rule_based_label"].nunique()
    limits = dict(zip(runs["run_id"], runs["max_length"]))
    for r in rows:
        n = [len(p) for p in pool[pool["rule_based_label"] == r.label_string]["pieces"]]
        assert r.examples == len(n)
        assert r.max_pieces == max(n)
        assert r.mean_pieces == pytest.approx(sum(n) / len(n))
        assert r.truncated == sum(x + 2 > limits[r.run_id] for x in n)


def test_small_vocabulary_cases(spark):
    # Vocabulary and texts are made up for the test.
    vocab = Vocabulary(("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "fresh", "mart", "cafe", "ole", "pump",
                        "##s", "7", ","))
    wp = WordPiece(spark, vocab)
    texts = ["FRESH MART", "Café Olé", "pumps 7, zzz", "", None, "fresh fresh fresh fresh fresh", "x" * 101]
    df = spark.createDataFrame(pd.DataFrame({"i": range(len(texts)), "t": texts}))
    rows = {r.i: r for r in df.select("i", wp.tokens("t").alias("k"),
                                      wp.model_ids(wp.tokens("t").ids, 6).alias("m")).collect()}
    assert list(rows[0].k.pieces) == ["fresh", "mart"]
    assert list(rows[1].k.pieces) == ["cafe", "ole"]
    assert list(rows[2].k.pieces) == ["pump", "##s", "7", ",", "[UNK]"]
    assert list(rows[2].m) == [2, 9, 10, 11, 12, 3]
    assert list(rows[3].k.pieces) == [] and list(rows[3].m) == [2, 3]
    assert list(rows[4].k.pieces) == []
    assert list(rows[5].m) == [2, 5, 5, 5, 5, 3]
    assert list(rows[6].k.pieces) == ["[UNK]"]


def test_a_repeated_word_is_tokenized_once():
    import pyarrow as pa

    from ledgerlab.functions.wordpiece import build_tokenizer, piece_ids

    tok, asked = build_tokenizer(("[PAD]", "[UNK]", "[CLS]", "[SEP]", "cafe", "bar", "##s", ".")), []

    class Counting:
        def encode_batch(self, texts, **options):
            asked.extend(texts)
            return tok.encode_batch(texts, **options)

    texts = ["Caf\u00e9 bars", None, "", "  bars\tcafe. bars ", "xyz bars", "cafe\u0301 \u0301bar"]
    found = piece_ids(Counting(), pa.array(texts)).to_pylist()
    assert found == [e.ids for e in tok.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert len(asked) == len(set(asked)) and asked.count("bars") == 1
