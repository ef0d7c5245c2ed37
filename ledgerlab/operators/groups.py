"""Groups of rows that are alike: a similarity join on word sets, and connected components."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlab.session import reliable_checkpoint
from ledgerlab.sources.datasets import content_key


def _rounded_up(part: Fraction, n: Column) -> Column:
    """The smallest whole number of at least ``part * n``."""
    return F.floor((n * part.numerator + part.denominator - 1) / part.denominator).cast("int")


def similar_sets(sets: DataFrame, min_similarity: float = 0.8, key: str = "set_id", words: str = "words",
                 longer_than: int = 0) -> DataFrame:
    """Pairs ``a, b`` (a < b) of word sets that share at least ``min_similarity`` of all their distinct words.

    ``sets`` has distinct keys and non-empty lists of distinct words.  Two sets
    that are alike must share one of their rarest words, so only sets that meet in
    such a word are compared.  No pair is missed.
    ``longer_than`` leaves out pairs in which neither set has more words.
    """
    share = Fraction(repr(min_similarity))
    each = sets.select(F.col(key).alias("id"), F.explode(words).alias("word"))
    ranked = each.join(each.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")).select(
        "id", F.col("ranked.word").alias("words"), F.size("ranked").alias("size"))
    ranked = reliable_checkpoint(ranked)
    rare = ranked.withColumn("word", F.explode(F.slice("words", F.lit(1), F.col("size") - _rounded_up(
        share, F.col("size")) + 1)))
    a, b = rare.alias("a"), rare.where(F.col("size") > longer_than).alias("b")
    common = F.size(F.array_intersect("a.words", "b.words"))
    return a.join(b, (F.col("a.word") == F.col("b.word")) & (F.struct("a.size", "a.id") < F.struct("b.size", "b.id"))
                  & (F.col("a.size") >= _rounded_up(share, F.col("b.size")))).where(
        common * share.denominator >= (F.col("a.size") + F.col("b.size") - common) * share.numerator).select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


# A set with more shortened forms than this is compared with others word by word.
MAX_FORMS = 128


def _spared(share: Fraction, size: int) -> int:
    """How many words a set of ``size`` may have that an alike set lacks."""
    return int((1 - share) * size)


def group_links(sets: DataFrame, min_similarity: float = 0.8, key: str = "set_id", words: str = "words") -> DataFrame:
    """Some pairs ``a, b`` of alike sets, enough to connect all that :func:`similar_sets` connects.

    Alike sets have a form in common that is left of each when a few of its words
    are dropped.  Of the sets with one form, the smallest is alike to every set
    that is alike to any of them, so links to it do; there are never more links
    than forms, however many sets share their words.  Long sets have too many
    forms: pairs with one of them come from :func:`similar_sets`.
    """
    share, longest = Fraction(repr(min_similarity)), 0
    while longest < MAX_FORMS and sum(comb(longest + 1, k) for k in range(_spared(share, longest + 1) + 1)) <= MAX_FORMS:
        longest += 1

    @F.arrow_udf("array<string>")
    def forms(lists: pa.Array) -> pa.Array:
        found = [[" ".join(kept) for k in range(_spared(share, len(w)) + 1) for kept in combinations(w, len(w) - k)]
                 for w in lists.to_pylist()]
        return pa.array(found, pa.list_(pa.string()))

    sized = sets.select(F.col(key).alias("id"), F.array_sort(words).alias("words"), F.size(words).alias("size"))
    shortened = reliable_checkpoint(sized.where(F.col("size") <= longest).select(
        "id", "size", F.explode(forms.asNondeterministic()("words")).alias("form")))
    kept = F.size(F.split("form", " "))

    def meet(a: str, b: str) -> Column:
        return kept * share.denominator >= (F.col(a) + F.col(b) - kept) * share.numerator

    # A form whose smallest set is alike to none of its own size or more links nothing.
    smallest = shortened.groupBy("form").agg(F.min_by("id", "size").alias("least_id"), F.min("size").alias("least"),
                                             F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) & meet("least", "least"))
    short = shortened.join(smallest, "form").where((F.col("id") != F.col("least_id")) & meet("size", "least")).select(
        F.least("id", "least_id").alias("a"), F.greatest("id", "least_id").alias("b"))
    if sized.where(F.col("size") > longest).isEmpty():
        return short.distinct()
    near = sized.where(F.col("size") >= _rounded_up(share, F.lit(longest + 1)))
    return short.unionByName(similar_sets(near, min_similarity, "id", "words", longest)).distinct()


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, group`` of every node of ``links``: the smallest node it is connected to.

    Two steps alternate: every node hands its larger neighbours, and then its
    smaller ones, over to the smallest of all.  That halves distances, so a
    long chain takes few rounds, and no step makes more links than there were.
    """
    links = reliable_checkpoint(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        "u <> v").distinct())
    state = None
    while state != (state := content_key(links)):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = reliable_checkpoint(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                                    .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        handed = large.join(least, "u")
        links = reliable_checkpoint(handed.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                                    .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("group")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("group")).distinct())
