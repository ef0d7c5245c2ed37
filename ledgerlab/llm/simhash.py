"""Near-duplicate documents by SimHash, with an exact search in Hamming space.

Documents with equal fingerprints are one node.  All pairs of nodes that
differ in at most ``max_bits`` bits are found by the generalised pigeonhole
principle: cut the 64 bits into ``m`` blocks and give block ``i`` a threshold
``t_i`` (-1 leaves it out) with ``sum(t_i) = max_bits - m + 1``; two near
fingerprints then differ by at most ``t_i`` in some block ``i``.

* Bits that agree often go to the same block, so the other blocks tell
  fingerprints apart better.
* The number of blocks and the thresholds come from a dynamic program over the
  estimated cost of probing and comparing, for the fingerprints at hand.
* Members of a bucket are compared in groups of bounded size, and each group
  reports a spanning forest of its links, never all its pairs.

Connected components of the links give each document its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.components import connected_components
from ledgerlab.session import reliable_checkpoint

BITS = 64
# Fingerprints compared at once by one task, in groups of two such chunks.
CHUNK = 4000
# Estimated cost of a shuffled probe in units of one comparison.
PROBE_COST = 200.0


def simhash(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, case-folded for A-Z; 0 without words.

    A bit is set when more than half of the shingles' XXH64 values have it;
    repeated shingles count each time.
    """
    import xxhash

    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(
        starts[:len(tokens) - span + 1].tolist(), ends[span - 1:].tolist())), np.uint64, len(tokens) - span + 1)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65536):  # bounds the unpacked bits of a very long text
        bits = np.unpackbits(hashes[part:part + 65536, None].view(np.uint8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the text's SimHash as a signed long; a null text counts as empty."""
    @F.pandas_udf("long")
    def fingerprints(texts):
        return texts.map(lambda t: simhash(t, shingle_words)).astype("uint64").astype("int64")

    return docs.withColumn("fingerprint", fingerprints(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the 64 x 64 counts of bits set together, summed over all of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            bits = np.unpackbits(values[:, None].view(np.uint8), axis=1, bitorder="little").astype(np.float32)
            rows += len(values)
            together += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS + 1, dtype=np.int32),
                                          "n": np.append(together.ravel(), rows).astype(np.int64)})

    cells = prints.select("fingerprint").mapInArrow(partial, "cell int, n long").groupBy("cell").agg(F.sum("n"))
    table = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def grouped_bits(together: np.ndarray, rows: int, blocks: int) -> list[list[int]]:
    """The 64 bits in ``blocks`` groups of nearly equal size, correlated bits together."""
    share = together / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(blocks):
        size = BITS // blocks + (k < BITS % blocks)
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].mean(axis=1)))))
        groups.append(sorted(group))
    return groups


def within_chance(differ: np.ndarray) -> np.ndarray:
    """For a block whose bits differ with the given chances: the chance of at most 0, 1, 2... differing bits."""
    exact = np.array([1.0])
    for q in differ:
        exact = np.convolve(exact, [1 - q, q])
    return np.cumsum(exact)


def allocate(rows: int, together: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest blocks and thresholds, ``(bits, threshold)`` each; blocks left out are not listed."""
    p = np.diag(together) / max(rows, 1)
    best_cost, best = math.inf, []
    for blocks in range(1, max_bits + 2):
        groups = grouped_bits(together, rows, blocks)
        # State: thresholds spent so far, counted as t + 1 so that a block left out spends 0.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            chance = within_chance(2 * p[group] * (1 - p[group]))
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, min(max_bits, 3) + 1):
                    probes = sum(math.comb(len(group), k) for k in range(t + 1))
                    more = cost + (rows * probes * PROBE_COST + rows * rows * chance[t] if t >= 0 else 0.0)
                    if more < step.get(spent + t + 1, (math.inf,))[0]:
                        step[spent + t + 1] = (more, [*chosen, t])
            plans = step
        cost, chosen = plans.get(max_bits + 1, (math.inf, []))
        if cost < best_cost:
            best_cost, best = cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]
    return best


def bucket_members(prints: DataFrame, blocks: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint in its own bucket of every block and, as a probe, in those within the threshold.

    Returns ``block, bucket, fingerprint``.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            for number, (bits, threshold) in enumerate(blocks):
                mask = np.array(sum(1 << b for b in bits), np.uint64).view(np.int64)
                for flips in range(threshold + 1):
                    for flipped in combinations(bits, flips):
                        change = np.array(sum(1 << b for b in flipped), np.uint64).view(np.int64)
                        yield pa.RecordBatch.from_pydict({
                            "block": np.full(len(values), number, np.int32), "bucket": (values & mask) ^ change,
                            "fingerprint": values})

    return prints.select("fingerprint").mapInArrow(members, "block int, bucket long, fingerprint long")


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints as all pairs within ``max_bits`` bits would: one less than nodes each."""
    links, waiting = [], prints.view(np.uint64)
    while len(waiting) > 1:
        root, waiting = waiting[0], waiting[1:]
        frontier = [root]
        while frontier and len(waiting):
            near = np.bitwise_count(waiting ^ frontier.pop()) <= max_bits
            if near.any():
                reached, waiting = waiting[near], waiting[~near]
                links += [(int(root), int(x)) for x in reached]
                frontier += list(reached)
    return links


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all those within ``max_bits`` bits."""
    rows, together = bit_statistics(prints)
    members = bucket_members(prints, allocate(rows, together, max_bits))
    # A large bucket is dealt into chunks, and every pair of chunks meets in one group.
    sizes = reliable_checkpoint(members.groupBy("block", "bucket").agg(F.count(F.lit(1)).alias("n"))
                                .where(F.col("n") > CHUNK)
                                .select("block", "bucket", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    if sizes.isEmpty():
        dealt = members.withColumns({"low": F.lit(0), "high": F.lit(0)})
    else:
        own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
        meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
        dealt = (members.join(sizes, ["block", "bucket"], "left").fillna(1, ["chunks"])
                 .select("block", "bucket", "fingerprint", F.explode(meets).alias("_m"))
                 .select("block", "bucket", "fingerprint", "_m.low", "_m.high"))
    groups = (dealt.groupBy("block", "bucket", "low", "high").agg(F.collect_list("fingerprint").alias("prints"))
              .where(F.size("prints") > 1).select("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            links: list[tuple[int, int]] = []
            for a, b in zip(ends[:-1], ends[1:]):
                group = flat[a:b].view(np.uint64)
                if len(group) <= 256:  # most small groups hold no link: one matrix tells
                    close = np.bitwise_count(group[:, None] ^ group[None, :]) <= max_bits
                    if int(close.sum()) == len(group):
                        continue
                    group = group[close.sum(axis=1) > 1]
                links += spanning_links(group, max_bits)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return groups.mapInArrow(compare, "a long, b long").where("a <> b")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``key, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest key among the documents reachable over
    links of at most ``max_bits`` differing bits, the document included.
    Null and empty texts have fingerprint 0 and link like any other.  Null
    keys are kept, but name a class only where it holds no other key.
    """
    marked = reliable_checkpoint(add_fingerprints(docs.select(key, text), shingle_words, text)
                                 .select(key, "fingerprint"))
    nodes = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min(key).alias("first_key")))
    classes = connected_components(near_links(nodes, max_bits), "a", "b")
    named = nodes.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    # Stored before the last join, so that copies of one text are spread over tasks.
    found = reliable_checkpoint(named.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(found, "fingerprint").select(key, "fingerprint", "component_id")
