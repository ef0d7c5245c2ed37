"""The operators applied to stored tables: ``<folder>/documents.parquet`` and its neighbours.

Every job takes a session and a folder, reads its whole tables and returns a
DataFrame.  ``documents`` holds ``doc_id, text, lang, source``; ``labels``
holds ``doc_id, quality``; ``benchmark`` holds ``item_id, text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlab.llm import (attention, byte_pairs, contamination, mixing, pairwise_quality, pseudonyms, quality_rules,
                           repetitions, sequences, sharding, simhash, whitening)
from ledgerlab.llm.subwords import read_ranks
from ledgerlab.llm.tables import store
from ledgerlab.session import run_token, work_dir

# Keys of the permutations; a deployment passes its own secret to the operators.
PSEUDONYM_KEY = "documents-2024"
ORDER_KEY = "training-order-1"

SHARDS = 40

# Target shares: the large crawl and the curated sources get half each, English twice a language's share.
MIX_WEIGHTS = {"crawl": 1.0, "curated": 1.0, "crawl/en": 2.0, "curated/en": 2.0}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(n: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced: ``doc_id, text, pseudonyms``."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), PSEUDONYM_KEY).select(
        "doc_id", "text", "pseudonyms")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id, fingerprint`` (hexadecimal) and ``component_id``."""
    classes = simhash.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place in it, and the shard it would have with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.add_slots(sharding.assign_shards(sized, "doc_id", [1.0] * SHARDS), ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; one document in ten is held out of the training."""
    docs = _table(spark, folder, "documents")
    scores = attention.score_texts(docs, F.coalesce(_remainder(10), F.lit(1)) != 0, read_ranks())
    return scores.select("doc_id", F.coalesce(_remainder(10) == 0, F.lit(False)).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def document_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document: kept unless too short, too repetitive or likely bad."""
    signals = F.col("_signals")
    counted = store(quality_rules.with_signals(_table(spark, folder, "documents").select("doc_id", "text"))
                    .drop("text"), "signals")
    failed = quality_rules.base_failed(signals)
    return quality_rules.judge(counted, "_signals").select(
        "doc_id", *(signals[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words")),
        failed.alias("base_failed"), (~failed & F.col("good_quality")).alias("kept"), "quality")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id, item_id, part, first_word, similarity``."""
    return contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                       ["doc_id"])


def mixed(docs: DataFrame, epoch: str = "epoch") -> DataFrame:
    """``docs`` mixed to the target shares over domain, language and source, as large as ``docs`` in words."""
    levels = {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("curated"), "lang": F.col("lang"),
              "source": F.col("source")}
    return mixing.mix(docs, levels, MIX_WEIGHTS, epoch=epoch)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents, one row per repetition: the documents' columns and ``epoch``."""
    return mixed(_table(spark, folder, "documents"))


def materialised(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as binary training shards below the working folder; returns the index of sequences."""
    target = f"{work_dir(docs.sparkSession)}/training-shards/{run_token()}"
    return sequences.write_sequences(docs, target, read_ranks(), ORDER_KEY)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fixed-stride shards in training order: one row per sequence."""
    return materialised(_table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document; a third of the documents is held out of the training."""
    fold = F.coalesce(_remainder(3), F.lit(0))
    counted = store(quality_rules.with_signals(_table(spark, folder, "documents").select("doc_id", "text"))
                    .drop("text"), "signals")
    labelled = counted.where(fold != 1).join(_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    return pairwise_quality.rank_quality(counted, "_signals", labelled, "quality").select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs in figures: how many, the one with most periods, and digests of the results."""
    found = repetitions.collapse_runs(docs)
    # The earlier run stays unless the next one has more periods: lengths are compared across periods, exactly.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.floor(1000 * F.col("_best.length") / F.col("_best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every usable embedding, one row each."""
    rows = _table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("x")) \
        .where(F.col("x").isNotNull())
    model = whitening.fit_whitening(store(rows.select("x").distinct(), "distinct-vectors"), "x", components=4)
    sums = F.array(*map(F.lit, model.sums)).cast("array<long>")
    gaps = F.zip_with("x", sums, lambda x, s: F.coalesce(x, F.lit(0)) * model.n - s)
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select(
        "vec_id", F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap * gap).alias("deviation"),
        F.posexplode(model.apply("x")).alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded as subword ids and decoded again: number of ids and digests of both."""
    ranks = read_ranks(name="byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", "ids", byte_pairs.decoded("ids", ranks).alias("decoded")).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
