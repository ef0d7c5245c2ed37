"""Near-duplicates, decontamination, shards, mixing, sequences and scores against brute force."""

from __future__ import annotations

import math
import os
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlab.llm import attention, contamination, mixing, sequences, sharding, simhash
from ledgerlab.llm.components import connected_components
from ledgerlab.llm.subwords import SubwordEncoder, read_ranks
from ledgerlab.llm.tables import store


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_near_duplicate_classes_match_all_pairs(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    rows += [(-1, ""), (-2, None), (-3, "one two"), (-3, "one two")]
    prints = np.array([simhash.simhash((t or "").encode(), 4) for _, t in rows], np.uint64)
    label = np.array([i for i, _ in rows])
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    while True:
        spread = np.where(near, label[None, :], 1 << 60).min(axis=1)
        if (spread == label).all():
            break
        label = spread
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_classes(table).collect()}
    assert found == {i: c for (i, _), c in zip(rows, label.tolist())}
    assert simhash.near_duplicate_classes(table.limit(0)).count() == 0


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 20)
    chain = [(1 << k) - 1 for k in range(0, 60, 3)] + [0x5A5A5A5A00000000 + i for i in range(100)]
    prints = spark.createDataFrame([(p,) for p in chain], "fingerprint long")
    parts = connected_components(simhash.near_links(prints, 4), "a", "b")
    assert parts.groupBy("component").count().count() == 2 and parts.count() == len(chain)


def test_simhash_finds_majorities():
    import xxhash

    text = b"A b\tc D e\n f a b c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, 4) == expected and simhash.simhash(b" \n", 4) == 0


def test_passages_match_brute_force(spark):
    # Made-up passages: whole, with one word changed, with many changed, in short and null texts.
    words = [f"w{i}" for i in range(400)]
    item, short = words[:60], words[100:103]
    changed, broken = item[:], item[::2]
    changed[30] = "other"
    texts = [" ".join(words[200:260] + item + words[260:300]), " ".join(words[300:340] + changed), " ".join(broken),
             " ".join(short), "", None, " ".join(words[200:400]), " ".join(item + words[210:230] + item)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, similarity double")
    items = spark.createDataFrame([(1, " ".join(item).upper() + "."), (2, " ".join(short)), (3, ""), (4, None)],
                                  "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.first_word, round(r.similarity, 3))
             for r in contamination.find_passages(docs, items, ["doc_id"]).collect()]
    assert sorted(found) == [(0, 1, 60, 1.0), (1, 1, 40, round(51 / 61, 3)), (3, 2, 0, 1.0), (7, 1, 0, 1.0), (7, 1, 80, 1.0)]
    assert contamination.find_passages(docs.limit(0), items, ["doc_id"]).count() == 0
    assert contamination.find_passages(docs, items.limit(0), ["doc_id"]).count() == 0


def jaccard(a: list[str], b: list[str]) -> float:
    """Weighted Jaccard similarity of the five-word shingles of two word lists."""
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def test_contaminated_pairs_match_all_windows(spark):
    # Made-up items of several lengths; documents hold them with a few words changed.
    rng = np.random.default_rng(5)
    items = [[f"w{w}" for w in rng.integers(0, 500, n)] for n in rng.integers(30, 90, 25)]
    docs = []
    for i in range(80):
        passage = list(items[i % len(items)])
        for at in rng.integers(0, len(passage), i % 4):
            passage[at] = "changed"
        docs.append([f"w{w}" for w in rng.integers(0, 500, 40)] + passage + ["end"] * (i % 3 * 10))
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
                if any(jaccard(doc[s:s + len(item)], item) >= 0.8 for s in range(len(doc) - len(item) + 1))}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{key} long, text string")
              for key, texts in (("doc_id", docs), ("item_id", items))]
    found = {(r.doc_id, r.item_id) for r in contamination.find_passages(*tables, ["doc_id"]).collect()}
    assert found == expected and 20 < len(expected) < 60


def test_item_index_selects_few_of_many_items(spark):
    # 10,000 made-up items of 50 to 249 words, a window for each of 200 of them.
    items = spark.range(10_000).select(F.col("id").alias("item_id"), F.array_join(F.transform(
        F.sequence(F.lit(1), 50 + F.col("id") % 200), lambda k: F.xxhash64("id", k).cast("string")), " ").alias("text"))
    parts = store(contamination.item_parts(items), "made-up-items")
    windows = parts.where("item_id < 200").select(F.col("item_id").alias("own"), F.size("hashes").alias("_length"),
                                                  F.col("fingerprint").alias("_print"))
    found = contamination.near_items(windows, parts).join(parts.select("part_id", "item_id"), "part_id")
    assert found.where("own = item_id").count() == 200 and found.count() < 0.001 * 200 * 10_000


def test_shards_follow_weights_and_grow_gently(spark):
    rows = spark.range(6000).select(F.when(F.col("id") >= 50, F.col("id")).alias("k"), F.lit("old").alias("shard"))
    placed = sharding.assign_shards(rows, "k", [1.0, 1.0, 2.0])
    sizes = {r.shard: r["count"] for r in placed.where("k is not null").groupBy("shard").count().collect()}
    assert abs(sizes[2] - 2975) < 200 and abs(sizes[0] - 1487) < 150
    moved = placed.where("grown_shard <> shard")
    assert {r.grown_shard for r in moved.collect()} == {3}
    again = sharding.assign_shards(rows, "k", [1.0, 1.0, 2.0, 1.0])
    assert again.select("k", "shard").exceptAll(placed.select("k", "grown_shard")).count() == 0
    slots = sharding.add_slots(placed, ["k"]).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(len(r.s))) for r in slots.collect())
    assert sharding.add_slots(placed.limit(0), ["k"]).count() == 0


def test_mix_moves_shortages_to_siblings_first(spark):
    # 10-word documents: domain a has languages x (scarce) and y, domain b has plenty.
    rows = [(i, "w " * 10, "a" if i < 60 else "b", "x" if i < 5 else "y", i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, epoch long")
    levels = {"domain": F.col("domain"), "lang": F.col("lang")}
    mix = mixing.mix(docs, levels, {"a": 1.0, "b": 1.0}, budget=1000, max_epochs=2)
    sizes = {(r.domain, r.lang): r["count"] for r in mix.groupBy("domain", "lang").count().collect()}
    assert sizes == {("a", "x"): 10, ("a", "y"): 40, ("b", "y"): 50}
    repeated = mixing.mix(docs, levels, {}, budget=10**6, max_epochs=2)
    assert repeated.count() == 400 and {r.epoch for r in repeated.collect()} == {0, 1}
    odd = spark.createDataFrame([(None, None, None, None, 1), (1, "a b", None, "x", 1), (1, "a b", None, "x", 1)], docs.schema)
    assert mixing.mix(odd, levels, {}).count() == 2
    assert mixing.mix(docs.limit(0), levels, {}).count() == 0


def test_used_up_source_with_many_documents_stays_within_its_epochs(spark):
    # So many documents that some come first in the order of the epoch that no longer fits.
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 > 0, "word").otherwise("")
                                      .alias("text"), F.lit("a").alias("source"))
    mix = mixing.mix(docs, {"source": F.col("source")}, {}, budget=10**6, max_epochs=2)
    times = mix.groupBy("doc_id").count().groupBy("count").count().collect()
    assert [tuple(r) for r in times] == [(2, 40_000)]


def test_shard_files_hold_every_document_once(spark, documents):
    folder = tempfile.mkdtemp(prefix="shards-", dir="/tmp")
    ranks = read_ranks()
    index = sequences.write_sequences(documents, folder, ranks, "k", length=256, slots_per_shard=500)
    rows = sorted(index.collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    read = list(sequences.read_sequences(folder, 0, len(rows), 256, 500))
    assert all(zlib.crc32(s.tobytes()) == r.crc32 for s, r in zip(read, rows))
    encoder = SubwordEncoder(ranks)
    expected = Counter(i for r in documents.collect() for i in encoder.encode(r.text or "").tolist())
    found = Counter(np.concatenate(read).tolist())
    found.pop(encoder.end)
    assert found == expected and {d for r in rows for d in r.doc_ids} == {r.doc_id for r in documents.collect()}
    assert os.path.getsize(f"{folder}/shard-0000000.bin") == 500 * 512
    empty = sequences.write_sequences(documents.limit(0), folder + "/none", ranks, "k")
    assert empty.count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_slots_are_a_permutation(total):
    assert sorted(sequences.permuted_slots(np.arange(total), total, "k").tolist()) == list(range(total))


def test_scores_beat_word_counts_on_held_out_texts(spark, documents):
    docs = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scored = {r.doc_id: r for r in attention.score_texts(docs, training, read_ranks()).collect()}
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    held = [i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0]
    seen = Counter(w for i, t in texts.items() if i not in set(held) for w in t)
    n, v = sum(seen.values()), len(seen)
    for i, t in texts.items():
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        assert math.isclose(scored[i].base_score, base, rel_tol=1e-9) and scored[i].n_tokens == len(t)
        assert scored[i].n_known == sum(w in seen for w in t) and scored[i].train_tokens == n
    assert sum(scored[i].score for i in held) > sum(scored[i].base_score for i in held) * 0.97


def test_scores_without_training_texts_or_known_words(spark):
    # Made-up rows: a text, an empty one and a null.
    docs = spark.createDataFrame([(1, "a b a"), (2, ""), (3, None)], "doc_id long, text string")
    rows = attention.score_texts(docs, F.lit(False), read_ranks()).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 4, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0)]
    assert attention.score_texts(docs.limit(0), F.lit(True), read_ranks()).count() == 0


def test_every_training_text_shapes_the_model(spark):
    # Ids made up for the test: long and short texts, in several partitions.
    texts = [list(range(i % 7, i % 7 + n)) for i, n in enumerate([1, 15, 16, 17, 40, 4000])]
    windows = np.concatenate(list(attention.each_word_once(map(np.array, texts))))
    targets = Counter(windows[:, 1:].ravel().tolist())
    del targets[attention.N_IDS - 1]
    assert targets == Counter(i for t in texts for i in t)
    stored = spark.createDataFrame([(t,) for t in texts], "ids array<short>").repartition(3)
    found = attention.sum_over_tasks(stored, lambda t: attention.company(t).ravel()).reshape(attention.N_IDS, -1)
    assert np.array_equal(found, attention.company(map(np.array, texts)))
    start = attention.train_attention(windows[:0], np.arange(attention.N_IDS) % attention.GROUPS)
    last = attention.train_on_all(start, stored.where("size(ids) < 4000")).weights["last"]
    moved = np.flatnonzero((last != start.weights["last"]).any(axis=1))
    assert set(range(43)) <= set(moved.tolist())
