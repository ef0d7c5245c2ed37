"""Language-model scores of whole texts from a small causal self-attention model.

A text is a sequence of words and one end.  The probability of a word has two
factors:

* the group of its leading subword, predicted by one attention head from the
  leading subwords of the words before it;
* the word within its group, from the word counts of the whole training corpus.

The attention model is trained in numpy.  Texts of any length are cut into
overlapping windows: each window scores its second half, with the first half
as context, so every word is scored once, in batches of masked attention.

Counts cover every training document and are joined by word, with the frequent
words sent to the tasks and the rare ones shuffled.  The groups come from the
company that subwords keep in all training documents.  The attention weights
start from a fit on a sample; then every task goes on with all training
documents of its partition, and the weights are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.subwords import SubwordEncoder
from ledgerlab.llm.tables import store

WINDOW, CONTEXT = 32, 16
GROUPS, WIDTH = 32, 16
# Leading subwords told apart: the most frequent ones, one for all others, and the end of a text.
N_IDS = 4096
SAMPLE_DOCS, STEPS, BATCH = 4000, 200, 256
# Frequent subwords whose nearness tells the others apart.
COMMON = 256
FREQUENT_WORDS = 50_000
COUNTER_WORDS = 400_000
SUM_PARTS = 32
SMOOTHING = 0.1
END = b""  # no word is empty


@dataclass
class AttentionModel:
    """One causal head over subword ids; predicts the group of the next leading subword."""

    group: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, ids: np.ndarray, first: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log probabilities of the next group at positions ``first`` on of each row of ``ids``."""
        w = self.weights
        query, keys, values = w["query"][ids[:, first:]], w["key"][ids], w["value"][ids]
        scores = query @ keys.transpose(0, 2, 1)
        distance = np.arange(first, ids.shape[1])[:, None] - np.arange(ids.shape[1])[None, :]
        scores += np.where(distance >= 0, w["near"][np.maximum(distance, 0)], np.float32(-1e9))
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        total = scores @ np.ones((ids.shape[1], 1), np.float32)
        mixed = (scores @ values) / total
        logits = mixed @ w["out"] + w["last"][ids[:, first:]]
        logits -= np.log(np.exp(np.minimum(logits, 60)) @ np.ones((GROUPS, 1), np.float32))
        return logits, {"query": query, "keys": keys, "values": values, "scores": scores, "total": total,
                        "mixed": mixed, "distance": distance}


def sums_by_id(ids: np.ndarray, values: list[np.ndarray], n_ids: int) -> list[np.ndarray]:
    """Sum the last axis' vectors of each array in ``values`` per id; the ids are sorted once for all of them."""
    flat = ids.ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    inside, starts = np.unique(flat[order], return_index=True)
    together = np.concatenate(values, axis=-1)
    total = np.zeros((n_ids, together.shape[-1]), np.float32)
    if len(flat):
        total[inside] = np.add.reduceat(together.reshape(len(flat), -1)[order], starts, axis=0)
    parts = np.split(total, np.cumsum([v.shape[-1] for v in values[:-1]]), axis=1)
    return [np.ascontiguousarray(p) for p in parts]


def fit(model: AttentionModel, batches: Iterable[np.ndarray], rate: Callable[[int], float]) -> int:
    """Improve the weights in place with Adam, one step per batch of windows; returns the number of windows."""
    w, group, n_windows = model.weights, model.group, 0
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    for step, rows in enumerate(batches, 1):
        ids, target = rows[:, :-1], group[rows[:, 1:]]
        logs, s = model.forward(ids, 0)
        attention = s["scores"] / s["total"]
        d_logits = np.exp(logs)
        np.put_along_axis(d_logits, target[..., None], np.take_along_axis(d_logits, target[..., None], 2) - 1, 2)
        d_logits /= target.size
        d_mixed = d_logits @ w["out"].T
        d_attention = d_mixed @ s["values"].transpose(0, 2, 1)
        d_scores = attention * (d_attention - (d_attention * attention).sum(axis=2, keepdims=True))
        by_id = sums_by_id(ids, [d_scores @ s["keys"], d_scores.transpose(0, 2, 1) @ s["query"],
                                 attention.transpose(0, 2, 1) @ d_mixed, d_logits], len(group))
        grads = dict(zip(("query", "key", "value", "last"), by_id))
        causal = s["distance"] >= 0
        grads["near"] = np.bincount(s["distance"][causal], d_scores.sum(axis=0)[causal], WINDOW).astype(np.float32)
        grads["out"] = s["mixed"].reshape(-1, WIDTH).T @ d_logits.reshape(-1, GROUPS)
        for k, g in grads.items():
            m, v = moment[k]
            m *= 0.9
            m += 0.1 * g
            v *= 0.99
            g *= g
            v += 0.01 * g
            scale = np.sqrt(v / np.float32(1 - 0.99**step))
            scale += 1e-8
            np.divide(m, scale, out=scale)
            scale *= rate(step) / (1 - 0.9**step)
            w[k] -= scale
        n_windows += len(rows)
    return n_windows


def train_attention(windows: np.ndarray, group: np.ndarray, seed: int = 0) -> AttentionModel:
    """Fit a new head on random rows of ``windows``, each ``WINDOW + 1`` subword ids."""
    rng, n_ids = np.random.default_rng(seed), len(group)
    shape = {"query": (n_ids, WIDTH), "key": (n_ids, WIDTH), "value": (n_ids, WIDTH), "near": (WINDOW,),
             "out": (WIDTH, GROUPS), "last": (n_ids, GROUPS)}
    w = {k: (rng.normal(size=s) * (0.0 if k in ("near", "last") else 0.3)).astype(np.float32)
         for k, s in shape.items()}
    model = AttentionModel(group, w)
    if not len(windows):
        return model
    share = np.bincount(group[windows].ravel(), minlength=GROUPS) + 1.0
    w["last"] += np.log(share / share.sum()).astype(np.float32)
    batches = (windows[rng.integers(len(windows), size=BATCH)] for _ in range(STEPS))
    fit(model, batches, lambda step: 0.02 * min(1.0, 2 * (1 - step / (STEPS + 1))))
    return model


def company(sequences: Iterable[np.ndarray], n_ids: int = N_IDS) -> np.ndarray:
    """Per id how often it stands near each of the ``COMMON`` most frequent ones, and in the last column its count.

    Ids are ranks by frequency, but the last two stand for all rare subwords and the end of a text.
    """
    column = np.full(n_ids, -1)
    column[:COMMON - 2], column[-2:] = np.arange(COMMON - 2), (COMMON - 2, COMMON - 1)
    found = np.zeros((n_ids, COMMON + 1))
    stretches = (ids[at:at + 256] for ids in sequences for at in range(0, len(ids), 256))
    # Products of counts up to 256, over 128 stretches: exact in single precision.
    while near := list(islice(stretches, 128)):
        place = np.repeat(np.arange(len(near)), [len(n) for n in near])
        counts = np.bincount(place * n_ids + np.concatenate(near), minlength=len(near) * n_ids)
        counts = counts.reshape(len(near), n_ids).astype(np.float32)
        profile = np.ones((len(near), COMMON + 1), np.float32)
        profile[:, column[column >= 0]] = counts[:, column >= 0]
        found += counts.T @ profile
    return found


def subword_groups(found: np.ndarray, seed: int = 0) -> np.ndarray:
    """Group the ids by the company they keep: k-means on their co-occurrence with frequent ids.

    The last id is the end of a text and has the last group to itself.
    """
    together, seen, n_ids = found[:, :-1], found[:, -1], len(found)
    expected = together.sum(axis=1, keepdims=True) * together.sum(axis=0) / max(together.sum(), 1)
    lift = np.log((together + 5 * together.sum(axis=0) / max(together.sum(), 1) + 1e-9)
                  / (expected + 5 * together.sum(axis=0) / max(together.sum(), 1) + 1e-9))
    left, strength, _ = np.linalg.svd(lift, full_matrices=False)
    points = left[:, :6] * strength[:6]
    rng, weight = np.random.default_rng(seed), seen + 0.01
    centers = points[rng.choice(n_ids, GROUPS - 1, replace=False, p=weight / weight.sum())]
    for _ in range(20):
        nearest = ((points[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        for g in range(GROUPS - 1):
            if (nearest == g).any():
                centers[g] = np.average(points[nearest == g], axis=0, weights=weight[nearest == g])
    nearest[-1] = GROUPS - 1
    return nearest


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-case (A-Z) words of a text and one end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``word, n`` over all training texts, ends included; tasks count before they shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(tokens_of(value.as_py()))
                if len(seen) > COUNTER_WORDS:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                          names=["word", "n"])

    texts = docs.where(training).select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def leading_ranks(encoder: SubwordEncoder, rank: np.ndarray, words: list[bytes]) -> np.ndarray:
    """The rank of each word's leading subword; the last one for the end of a text."""
    found = np.full(len(words), N_IDS - 1, np.int16)
    real = np.fromiter((w != END for w in words), bool, len(words))
    found[real] = rank[encoder.leading_ids([w for w in words if w != END])]
    return found


class WordNumbers(dict):
    """Numbers words by first sight; ``unseen`` lists the words numbered since it was last emptied."""

    def __init__(self, words: Iterable[bytes]):
        super().__init__(zip(words, range(1 << 62)))
        self.unseen: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.unseen.append(word)
        return number


def rank_subwords(ranks: bytes, words: list[bytes], counts: list[int]) -> np.ndarray:
    """Rank of each subword id among the leading ones; ids past the first ``N_IDS - 2`` share one rank."""
    encoder = SubwordEncoder(ranks)
    real = [(w, n) for w, n in zip(words, counts) if w != END]
    seen = np.zeros(encoder.end)
    if real:
        np.add.at(seen, encoder.leading_ids([w for w, _ in real]), [n for _, n in real])
    rank = np.empty(encoder.end, np.int64)
    rank[np.argsort(-seen, kind="stable")] = np.arange(encoder.end)
    return np.minimum(rank, N_IDS - 2)


def text_windows(ids: np.ndarray) -> np.ndarray:
    """Rows of ``WINDOW + 1`` ids; the last ``WINDOW - CONTEXT`` of each row together are ``ids``, then ends."""
    step = WINDOW - CONTEXT
    rows = -(-len(ids) // step)
    padded = np.full(CONTEXT + 1 + rows * step, N_IDS - 1)
    padded[CONTEXT + 1:CONTEXT + 1 + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 1)[::step]


def each_word_once(sequences: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Batches of windows in which every word of every text is to be predicted once."""
    rows, n_rows = [], 0
    for ids in sequences:
        windows = text_windows(ids)
        for start in range((len(windows) - 1) % 2, len(windows), 2 * BATCH):
            rows.append(windows[start:start + 2 * BATCH:2])
            n_rows += len(rows[-1])
            if n_rows >= BATCH:
                yield np.concatenate(rows)
                rows, n_rows = [], 0
    if rows:
        yield np.concatenate(rows)


def sum_over_tasks(sequences: DataFrame, measure: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray | float:
    """Sum of ``measure`` over the partitions of ``ids``; 0 without partitions.

    Every partition's array is cut into parts, and one task adds up each part;
    so the driver receives one array, however many partitions there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (ids.values.to_numpy().astype(np.int64) for batch in batches for ids in batch.column(0))
        parts = np.array_split(measure(texts).astype(np.float64), SUM_PARTS)
        yield pa.RecordBatch.from_pydict({"part": np.arange(SUM_PARTS, dtype=np.int32),
                                          "sums": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0.0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_pydict({"part": pa.array(total.keys(), pa.int32()),
                                          "sums": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    schema = "part int, sums binary"
    summed = sequences.select("ids").mapInArrow(run, schema).repartition(SUM_PARTS, "part").mapInArrow(add, schema)
    parts = dict(summed.collect())
    return np.concatenate([np.frombuffer(parts[i]) for i in sorted(parts)]) if parts else 0.0


def train_on_all(model: AttentionModel, sequences: DataFrame) -> AttentionModel:
    """Go on training with every text: each task with its own, then the mean weights by number of windows."""
    def trained(texts: Iterator[np.ndarray]) -> np.ndarray:
        own = AttentionModel(model.group, {k: v.copy() for k, v in model.weights.items()})
        n = fit(own, each_word_once(texts), lambda step: 0.01 / step**0.5)
        return np.concatenate([*(v.ravel() * float(n) for v in own.weights.values()), [n]])

    sums = sum_over_tasks(sequences, trained)
    if not np.any(sums):
        return model
    sizes = np.cumsum([v.size for v in model.weights.values()])
    means = np.split((sums / sums[-1]).astype(np.float32), sizes)
    return AttentionModel(model.group, {k: m.reshape(v.shape) for (k, v), m in zip(model.weights.items(), means)})


def group_scores(model: AttentionModel, texts: list[np.ndarray], offset: np.ndarray) -> np.ndarray:
    """Per text the sum of log10 P(group of the next word) plus the group's ``offset``, each word once."""
    step = WINDOW - CONTEXT
    windows = [text_windows(ids) for ids in texts]
    rows = np.concatenate(windows)
    each = np.empty((len(rows), step))
    for a in range(0, len(rows), 256):
        part = rows[a:a + 256]
        logs, _ = model.forward(part[:, :-1], CONTEXT)
        groups = model.group[part[:, CONTEXT + 1:]]
        each[a:a + 256] = np.take_along_axis(logs, groups[..., None], 2)[..., 0] / np.log(10) + offset[groups]
    flat, starts = each.ravel(), np.cumsum([0, *(len(w) * step for w in windows[:-1])])
    return np.array([flat[a:a + len(ids)].sum() for a, ids in zip(starts, texts)])


def score_texts(docs: DataFrame, training: Column, ranks: bytes, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Score every text of ``docs``; ``training`` marks the rows that are learned from.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the model's log10 probability of the text's words and end,
    ``base_score`` that of smoothed word counts alone.  Null texts are empty:
    one end.  Without training rows every count is 0.
    """
    counts = store(count_words(docs, training, text), "word_counts", level=1)
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    # Stored first: a collected limit would send every partition's top words to the driver.
    frequent = store(counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS), "frequent_words").collect()
    known = {bytes(r.word): r.n for r in frequent}
    # The last entry is for the rare words, whose counts are joined later.
    logs = np.append(np.log10(np.array(list(known.values()), float) + SMOOTHING), 0.0)
    rank = rank_subwords(ranks, list(known), list(known.values()))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = SubwordEncoder(ranks), TaskContext.get().partitionId() << 36
        numbers, frequent_leads = WordNumbers(known), leading_ranks(encoder, rank, list(known))
        leads = frequent_leads
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [tokens_of(t) for t in batch.column(2).to_pylist()]
                words = list(chain.from_iterable(texts))
                if len(numbers) > COUNTER_WORDS:
                    numbers, leads = WordNumbers(known), frequent_leads
                number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                leads = np.append(leads, leading_ranks(encoder, rank, numbers.unseen))
                numbers.unseen.clear()
                is_rare = number >= len(known)
                ends = np.cumsum([0, *map(len, texts)])
                rare_ends = np.append(0, np.cumsum(is_rare))[ends]
                rare = pa.array([words[i] for i in np.flatnonzero(is_rare)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(texts)), pa.int64()), batch.column(0), batch.column(1),
                     pa.array(np.diff(ends)), pa.array(np.diff(ends) - np.diff(rare_ends)),
                     pa.array(np.add.reduceat(logs[np.minimum(number, len(known))], ends[:-1])),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leads[number])),
                     pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), rare)],
                    names=["row", key, "training", "n_tokens", "n_found", "found", "ids", "rare"])
                row += len(texts)

    # Every text is taken apart once; training and scoring both read the stored ids.
    kind = docs.schema[key].dataType.simpleString()
    sequences = store(docs.select(key, F.coalesce(training, F.lit(False)), F.coalesce(F.col(text), F.lit("")).cast("binary"))
                      .mapInArrow(leading, f"row long, `{key}` {kind}, training boolean, n_tokens long, n_found long, "
                                           "found double, ids array<short>, rare array<binary>"), "leading_subwords")
    learned = sequences.where("training")
    found = sum_over_tasks(learned, lambda texts: company(texts).ravel())
    group = subword_groups((found + np.zeros(N_IDS * (COMMON + 1))).reshape(N_IDS, COMMON + 1))
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * SAMPLE_DOCS / max(learned.count(), SAMPLE_DOCS))
    sample = [text_windows(np.array(r.ids)) for r in learned.where(drawn).select("ids").collect()]
    model = train_on_all(train_attention(np.concatenate(sample) if sample else np.empty((0, 0)), group), learned)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = SubwordEncoder(ranks), np.zeros((GROUPS, 2))
        for batch in batches:
            np.add.at(totals, group[leading_ranks(encoder, rank, batch.column(0).to_pylist())],
                      np.stack([batch.column(1).to_numpy(), np.ones(batch.num_rows)], axis=1))
        yield pa.RecordBatch.from_pydict({"g": np.arange(GROUPS), "n": totals[:, 0], "v": totals[:, 1]})

    size = np.zeros(GROUPS)
    for g, n, v in (counts.mapInArrow(grouped, "g long, n double, v double").groupBy("g")
                    .agg(F.sum("n"), F.sum("v")).collect()):
        size[g] = n + SMOOTHING * v
    offset = -np.log10(size + SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [ids.values.to_numpy().astype(np.int64) for ids in batch.column(5)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(group_scores(model, texts, offset))],
                                                 names=[*batch.schema.names[:5], "model"])

    scored = store(sequences.select("row", key, "n_tokens", "n_found", "found", "ids").mapInArrow(
        score, f"row long, `{key}` {kind}, n_tokens long, n_found long, found double, model double"), "scores", level=1)
    # Rare words meet their counts in a shuffle; frequent ones, which would crowd it, are done already.
    rare = (sequences.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_logs")))
    word_logs = F.col("found") + F.coalesce("_logs", F.lit(0.0))
    base = float(np.log10(n_all + SMOOTHING * (n_distinct + 1)))
    return scored.join(rare, "row", "left").select(
        key, "n_tokens", (F.col("n_found") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(int(n_all)).cast("long").alias("train_tokens"),
        (word_logs - F.col("n_tokens") * base).alias("base_score"), (word_logs + F.col("model")).alias("score"))
