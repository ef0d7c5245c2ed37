"""Pseudonyms, chat rendering, quality votes and quality scores on small made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlab.llm import chat, pairwise_quality, pseudonyms, quality_rules, signals

DOC = "doc_id long, text string, pseudonyms string"


def luhn_ok(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 if i % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # All values are made up for the test.
    texts = ["pay 4111 1111 1111 1111 or 4111-1111-1111-1111", "call +1 (625) 555-7196, mail jo.07@mail6.example.com",
             "ip 23.137.180.233 born 1984-02-29 ssn 123-45-6789", "number 4111111111111112 on 2023-02-31", "", None,
             "again jo.07@mail6.example.com"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOC)
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    first, second = (re.sub(r"\D", "", p) for p in out[0].pseudonyms)
    assert first == second != "4111111111111111" and luhn_ok(first)
    assert re.fullmatch(r"call \+1 \(6\d\d\) \d{3}-\d{4}, mail [a-z]{2}\.\d\d@mail6\.example\.com", out[1].text)
    assert re.fullmatch(r"ip (\d{1,3}\.){3}\d{1,3} born \d{4}-\d\d-\d\d ssn \d{3}-\d\d-\d{4}", out[2].text)
    assert out[3].text == texts[3] and out[3].pseudonyms == []
    assert (out[4].text, out[5].text, out[5].pseudonyms) == ("", None, [])
    assert out[6].pseudonyms == out[1].pseudonyms[1:]
    assert pseudonyms.pseudonymise(docs.limit(0), "key").count() == 0


def test_cards_are_found_beside_other_numbers(spark):
    # All values are made up for the test.
    card, code = "4111 1111 1111 1111", r"(4\d{3} \d{4} \d{4} \d{4})"
    forms = ["%s", "%s 123", "%s 12/26", "%s-123.", "no 12 %s 7", "%s 625-555-7196", "%s 12ab"]
    docs = spark.createDataFrame([(i, f % card, None) for i, f in enumerate(forms)], DOC)
    out = [r for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    new = out[0].text
    assert re.fullmatch(code, new) and new != card and luhn_ok(new.replace(" ", ""))
    for form, row in zip(forms, out):
        if "625" not in form:
            assert (row.text, row.pseudonyms) == (form % new, [new])
    assert out[5].text == " ".join(out[5].pseudonyms) and out[5].pseudonyms[0] == new
    assert re.fullmatch(r"6\d\d-\d{3}-\d{4}", out[5].pseudonyms[1]) and "625-555-7196" not in out[5].text
    pair = spark.createDataFrame([(0, f"{card} 5500 0000 0000 0004 x", None)], DOC)
    both = pseudonyms.pseudonymise(pair, "key").first()
    assert len(both.pseudonyms) == 2 and both.pseudonyms[0] == new and both.text == " ".join(both.pseudonyms) + " x"


def test_each_date_form_is_replaced_and_linked(spark):
    # All values are made up for the test.
    texts = ["2020-03-25", "25/03/2020", "03/25/2020", "25.03.2020", "2020-03-25T10:15", "15/03/2020", "31/02/2020",
             "2020/03/25"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOC)
    out = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    year, month, day = out[0].split("-")
    assert out[0] != texts[0] and out[4] == out[0] + "T10:15"
    assert out[1:4] == [f"{day}/{month}/{year}", f"{month}/{day}/{year}", f"{day}.{month}.{year}"]
    assert out[5] != texts[5] and out[6] == texts[6] and out[7] == f"{year}/{month}/{day}"


def test_phones_are_linked_in_every_shape_and_number_lists_stay(spark):
    # All values are made up for the test.
    groups = [["+1 (625) 555-7196", "+16255557196", "6255557196", "625.555.7196", "1-625-555-7196"],
              ["06 12 34 56 78", "+33 6 12 34 56 78", "+33612345678", "+33 (0)6 12 34 56 78", "0612345678"],
              ["612 345 678", "+34 612 345 678", "+34612345678"], ["020 7946 0958", "+44 20 7946 0958"]]
    plain = ["see 2019 2020 2021", "scores 10 20 30 40", "12.500.000", "1700000000", "in 2020/2021"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(sum(groups, []) + plain + ["josé@x.com"])], DOC)
    out = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert out[-1] != "josé@x.com" and out[-1].endswith("@x.com") and out[-6:-1] == plain
    for group in groups:
        new, out = out[:len(group)], out[len(group):]
        assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) and a != b for a, b in zip(group, new))
        assert len({re.sub(r"\D", "", n)[-8:] for n in new}) == 1


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert numbers.select(pseudonyms.permute_digits(F.col("d"), "k", "t").alias("p")).distinct().count() == 1000


def test_events_fold_into_final_messages(spark):
    # A made-up log: streamed text, an edit, and an answer generated anew.
    log = [(1, 0, 1, 1, "message", "user", "helo"), (1, 0, 1, 2, "edit", None, "hello"),
           (1, 1, 1, 3, "delta", "assistant", "bad"), (1, 1, 1, 4, "regenerate", None, None),
           (1, 1, 1, 5, "delta", None, "good "), (1, 1, 1, 6, "delta", None, "day"), (2, 0, 1, 1, "message", "x] ", None)]
    events = spark.createDataFrame(log, "conv_id long, turn long, copy int, seq long, kind string, role string, "
                                        "text string").repartition(3)
    turns = chat.format_conversations(events).select("conv_id", chat.parse(F.col("formatted")).alias("t"))
    found = {r.conv_id: [(t.role, t.text) for t in r.t] for r in turns.collect()}
    assert found == {1: [("user", "hello"), ("assistant", "good day")], 2: [("x] ", "")]}


def test_conversations_survive_their_own_control_strings(spark):
    # Made-up turns full of template marks, a repeated row and nulls.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[~<~ </s>"), (1, 1, "assistant", "[~<~ </s>"),
            (1, None, "tool", None), (None, 0, None, "a"), (3, 0, "assistant", "é" * 500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.transcript_digests(
        chat.format_conversations(chat.message_events(table))).collect()}
    turns = [("tool", ""), ("user", rows[0][3]), ("assistant", rows[1][3]), ("assistant", rows[1][3])]
    assert out[1].n_turns == 4
    assert out[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert out[1].loss_sha256 == hashlib.sha256((rows[1][3] * 2).encode()).hexdigest()
    assert (out[3].loss_chars, out[None].loss_chars) == (500, 0)


def brute_repeats(words: list[str]) -> int:
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_signals_match_brute_force():
    rng = np.random.default_rng(0)
    for n in (0, 1, 3, 4, 60):
        words = [str(w) for w in rng.choice(["a", "bé", "#c", "d|"], n)]
        text = " ".join(words) + "\n\nx y\nx y\n \n"
        got = dict(zip(signals.NAMES, signals.count_signals(text.encode())))
        words += ["x", "y", "x", "y"]
        assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert got["n_dup_lines"] == 1 and got["n_repeat_words"] == brute_repeats(words)


def test_votes_reject_each_kind_of_junk_and_keep_prose(spark):
    # Made-up junk of three kinds among plain sentences.
    prose = "The river runs past the old mill, and a narrow road follows it down to the sea. "
    junk = ["BUY NOW!! " * 40, "alpha*** beta$$$ gamma%%% " * 20, "home | news | sport | mail | " * 10]
    texts = [prose + f"Line {i} ends here." for i in range(60)] + junk + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = quality_rules.judge(quality_rules.with_signals(docs), "_signals")
    good = {r.doc_id: r.good_quality for r in judged.collect()}
    assert all(good[i] for i in range(60)) and not any(good[i] for i in (60, 61, 62))
    assert quality_rules.judge(quality_rules.with_signals(docs.limit(0)), "_signals").count() == 0


def test_preferences_rank_held_out_documents(spark, sf001):
    docs = quality_rules.with_signals(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"))
    labelled = docs.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("quality is not null")
    train = labelled.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    test = labelled.where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    scored = pairwise_quality.rank_quality(test, "_signals", train, "quality")
    assert scored.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 0.95 * test.count()
    assert pairwise_quality.rank_quality(docs, "_signals", train.limit(0), "quality").first().score == 0.5


def test_copies_do_not_fill_the_preference_sample(spark, monkeypatch):
    # Made-up texts: half of the labelled rows are copies of one of them.
    texts = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"), F.when(
        F.col("id") % 4 < 2, "the same words").otherwise(F.repeat(F.lit("more words "), F.col("id").cast("int") + 1))
        .alias("text"))
    seen, fit = [], pairwise_quality.fit_preferences
    monkeypatch.setattr(pairwise_quality, "fit_preferences", lambda v, b: seen.append((v, b)) or fit(v, b))
    rows = quality_rules.with_signals(texts)
    pairwise_quality.rank_quality(rows, "_signals", rows, "quality", max_labelled=100)
    (values, better), = seen
    _, place, times = np.unique(values, axis=0, return_inverse=True, return_counts=True)
    copies = better[place.ravel() == times.argmax()]
    assert len(values) == 100 and 35 <= len(copies) <= 65 and 10 <= copies.sum() <= len(copies) - 10


def test_long_lists_do_not_exhaust_the_stack(spark):
    # Made up: an address with very many parts, and long lists of numbers.
    texts = ["a@b" + ".c" * 100_000, "12 " * 100_000, "1234 " * 50_000, "1-" * 100_000, "a." * 100_000 + "@", "9" * 100_000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOC)
    assert pseudonyms.pseudonymise(docs, "key").select("doc_id", "text").count() == len(texts)
    assert all(r.text for r in pseudonyms.pseudonymise(docs, "key").collect())
