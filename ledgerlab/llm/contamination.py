"""Benchmark passages inside training documents.

A document is contaminated when a window of it, as long as a benchmark item,
is nearly the same text: the weighted Jaccard similarity of their five-word
shingles (weights are the shingles' counts) reaches ``MIN_SIMILARITY``.

1. Every document becomes the sequence of its shingle hashes.
2. Windows are laid where the document shares a shingle with an item, aligned
   so that the shared shingle has the same place in both.  A window without a
   shared shingle has similarity 0, so none is missed.
3. Each window gets a SimHash fingerprint.  Multi-index blocks find every item
   of the window's own length whose fingerprint lies within ``RADIUS`` bits:
   with 8 blocks and at most 23 differing bits, some block differs in at most 2.
   The index holds fingerprints alone.
4. The exact similarity decides on each candidate, whose shingles are fetched
   only then.

Everything is SQL functions; the texts are read once and never shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.llm.expressions import let
from ledgerlab.llm.tables import lookup_table, store
from ledgerlab.session import reliable_checkpoint

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, RADIUS = 8, 8, 23
# Longer items are compared in parts of this size at most.
PART_SHINGLES = 1000
# A two-probe Bloom filter of the items' shingles passes over most documents.  It has 16 bits or more for each
# shingle, up to 2^20 longs; beyond 4 million shingles more documents pass it, and the join with the items decides.
MIN_FILTER_WORDS, MAX_FILTER_WORDS = 1 << 16, 1 << 20

# Four counters of 16 bits in a long; bit 14 of a counter tells a majority.
LANES, HALF = 0x0001000100010001, 1 << 14


# ASCII characters other than letters and digits part words.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"


def words(text: Column) -> Column:
    """Lower-case words of a text, without ASCII punctuation; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def shingle_hashes(tokens: Column) -> Column:
    """Hashes of the five-word shingles in order; a shorter text is one shingle, an empty one has none."""
    def joined(hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.xxhash64(
            h, *(F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS))))
        return F.slice(each, F.lit(1), F.greatest(F.size(hashes) - SHINGLE_WORDS + 1, F.lit(1)))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), joined)


def window_simhash(hashes: Column) -> Column:
    """SimHash of up to 16,000 hashes: each bit is the majority of that bit over the hashes.

    Sixteen longs hold the 64 bit counts, four in each.
    """
    names = [f"c{k}" for k in range(16)]
    start = F.struct(*(F.lit(0).cast("long").alias(c) for c in names))

    def add(acc: Column, h: Column) -> Column:
        return F.struct(*((acc[c] + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(LANES))).alias(c)
                          for k, c in enumerate(names)))

    carry = (F.lit(HALF - 1) - F.floor(F.size(hashes) / 2)) * F.lit(LANES)

    def majority(acc: Column) -> Column:
        bits = F.lit(0).cast("long")
        for k, c in enumerate(names):
            over = F.shiftrightunsigned((acc[c] + carry).bitwiseAND(F.lit(HALF * LANES)), 14)
            bits = bits.bitwiseOR(F.shiftleft(over, k))
        return bits

    return F.aggregate(hashes, start, add, majority)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller counts over the sum of the larger counts of two shingle lists."""
    def count(xs: Column, x: Column) -> Column:
        return F.size(F.filter(xs, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda total, x: total + F.least(count(a, x), count(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def item_parts(items: DataFrame) -> DataFrame:
    """``item_id, part, hashes, fingerprint, part_id`` of the items, long ones in equal parts; empty ones drop out."""
    hashed = items.select("item_id", shingle_hashes(words(F.col("text"))).alias("_all")).where(F.size("_all") > 0)
    parts = F.ceil(F.size("_all") / PART_SHINGLES).cast("int")
    length = F.ceil(F.size("_all") / parts).cast("int")
    cut = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.slice("_all", i * length + 1, length))
    return (hashed.select("item_id", F.posexplode(cut).alias("part", "hashes")).where(F.size("hashes") > 0)
            .withColumn("fingerprint", window_simhash(F.col("hashes")))
            .withColumn("part_id", F.monotonically_increasing_id()))


def filter_probes(h: Column, words: int) -> list[tuple[Column, Column]]:
    """Two places of a hash in the Bloom filter: the index of a long and a bit in it."""
    return [(F.shiftright(h, by).bitwiseAND(F.lit(words - 1)).cast("int"),
             F.shiftright(h, by + 20).bitwiseAND(F.lit(63)).cast("int")) for by in (0, 26)]


def bloom_filter(parts: DataFrame, shingles: int) -> tuple[Column, int]:
    """The items' shingles as a literal bit array, and its number of longs."""
    size = min(max(1 << (shingles // 4).bit_length(), MIN_FILTER_WORDS), MAX_FILTER_WORDS)
    probes = F.explode(F.array(*(F.struct(w.alias("word"), b.alias("bit"))
                                 for w, b in filter_probes(F.col("h"), size))))
    rows = (parts.select(F.explode("hashes").alias("h")).select(probes.alias("p")).groupBy("p.word")
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p.bit"))).alias("value"))
            .collect())
    table = [0] * size
    for r in rows:
        table[r.word] = r.value
    return F.from_json(F.lit("[" + ",".join(map(str, table)) + "]"), "array<bigint>"), size


def maybe_known(h: Column, seen: Column, size: int) -> Column:
    """Whether the Bloom filter holds a hash: always true for an item's shingle, rarely for another."""
    first, second = (F.call_function("shiftright", F.get(seen, word), bit).bitwiseAND(F.lit(1)) == 1
                     for word, bit in filter_probes(h, size))
    return first & second


def _shingle_places(parts: DataFrame) -> DataFrame:
    """Each place of each item part: ``_hash, _offset, _length`` and ``_before``, the shingle to its left."""
    places = parts.select(F.posexplode("hashes").alias("_offset", "_hash"), "hashes")
    return places.select("_hash", "_offset", F.size("hashes").alias("_length"),
                         F.get("hashes", F.col("_offset") - 1).alias("_before")).distinct()


def _blocks(print_: Column) -> Column:
    """The fingerprint's blocks, each with its place: ``place * 256 + bits``."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(*(F.shiftrightunsigned(print_, k * BLOCK_BITS).bitwiseAND(F.lit(mask)).cast("int")
                     + (k << BLOCK_BITS) for k in range(BLOCKS)))


def _block_index(parts: DataFrame) -> DataFrame:
    """Item parts under every block value within ``RADIUS // BLOCKS`` bits of their own, without their shingles."""
    near = RADIUS // BLOCKS
    flips = [sum(1 << b for b in chosen) for n in range(near + 1) for chosen in combinations(range(BLOCK_BITS), n)]
    return (parts.select("part_id", "fingerprint", F.size("hashes").alias("_length"),
                         F.explode(_blocks(F.col("fingerprint"))).alias("_own"))
            .withColumn("_index", F.explode(F.transform(F.array(*map(F.lit, flips)),
                                                        lambda f: F.col("_own").bitwiseXOR(f)))).drop("_own"))


def _first_near_block(a: Column, b: Column) -> Column:
    """The first block in which two fingerprints differ in at most ``RADIUS // BLOCKS`` bits."""
    apart, mask = a.bitwiseXOR(b), F.lit((1 << BLOCK_BITS) - 1)
    return F.coalesce(*(F.when(F.bit_count(F.shiftrightunsigned(apart, k * BLOCK_BITS).bitwiseAND(mask))
                               <= RADIUS // BLOCKS, k) for k in range(BLOCKS)))


def near_items(windows: DataFrame, parts: DataFrame) -> DataFrame:
    """``windows`` joined to the ``part_id`` of every item part of their length within ``RADIUS`` bits, once each.

    ``windows`` needs ``_print`` and ``_length``.
    """
    return (windows.withColumn("_index", F.explode(_blocks(F.col("_print"))))
            .join(lookup_table(_block_index(parts)), ["_index", "_length"])
            .where((F.bit_count(F.col("_print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
                   & (F.shiftright("_index", BLOCK_BITS) == _first_near_block(F.col("_print"), F.col("fingerprint"))))
            .drop("_index", "fingerprint"))


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str]) -> DataFrame:
    """Contaminated windows: the ``keep`` columns of the document, ``item_id, part, first_word, similarity``.

    ``docs`` needs a ``text``, ``items`` an ``item_id`` and a ``text``.  Null and
    empty texts match nothing.  An item that occurs several times in a document
    gives one row per place; equal rows of a table are reported each.
    """
    # Stored, so that Spark knows how large the shingles are when it joins them to the candidates.
    parts = store(item_parts(items), "benchmark-parts")
    longest, shingles = parts.agg(F.max(F.size("hashes")), F.sum(F.size("hashes"))).first()
    longest = longest or 1
    seen = bloom_filter(parts, shingles or 0)

    hashed = docs.select(*(F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)),
                         shingle_hashes(words(F.col("text"))).alias("_h"))
    places = F.filter(F.transform("_h", lambda h, i: F.when(maybe_known(h, *seen), i)), lambda i: i.isNotNull())
    keys = [f"_k{i}" for i in range(len(keep))]
    # Around each shared shingle, the stretch that can hold a window over it.
    found = (hashed.where(F.exists("_h", lambda h: maybe_known(h, *seen)))
             .select(*keys, "_h", F.explode(places).alias("_at"))
             .withColumn("_from", F.greatest(F.col("_at") - longest, F.lit(0)))
             .select(*keys, "_at", "_from", F.get("_h", F.col("_at")).alias("_hash"),
                     F.slice("_h", F.col("_from") + 1, 2 * longest + 1).alias("_near")))

    shared = reliable_checkpoint(_shingle_places(parts))
    start = F.col("_at") - F.col("_offset")
    windows = (found.join(lookup_table(shared), "_hash")
               # One window per run of shared shingles: its first one lays it.
               .where((F.col("_at") == 0) | F.col("_before").isNull()
                      | (F.get("_near", F.col("_at") - F.col("_from") - 1) != F.col("_before")))
               .withColumn("_start", F.greatest(start, F.lit(0)))
               .withColumn("_window", F.slice("_near", F.col("_start") - F.col("_from") + 1, F.col("_length")))
               .select(*keys, "_start", "_length", "_window", window_simhash(F.col("_window")).alias("_print")))
    candidates = (near_items(windows, parts).join(parts.select("part_id", "item_id", "part", "hashes"), "part_id")
                  .withColumn("similarity", weighted_similarity(F.col("_window"), F.col("hashes")))
                  .where(F.col("similarity") >= MIN_SIMILARITY))
    best = candidates.groupBy(*keys, "_start", "item_id", "part").agg(F.max("similarity").alias("similarity"))
    return best.select(*(F.col(k).alias(c) for k, c in zip(keys, keep)), "item_id", "part",
                       F.col("_start").alias("first_word"), "similarity")
