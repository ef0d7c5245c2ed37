"""From raw documents to training shards in five stages.

Each stage is a function of ``(spark, docs, folder)`` that works on all rows
its predecessor kept.  ``folder`` holds the tables a stage needs besides
``docs``.  ``run`` stores every stage's result, so a stopped run leaves whole
tables and a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlab.llm import contamination, jobs, quality_rules, simhash
from ledgerlab.llm.tables import lookup_table, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is long enough, not repetitive, and good by the votes of the quality rules.

    Null and empty texts go; repeated rows are judged alike.
    """
    judged = quality_rules.judge(quality_rules.with_signals(docs), "_signals", quality="_quality", good="_good")
    kept = judged.where(~quality_rules.base_failed(F.col("_signals")) & F.col("_good"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class: the first by ``doc_id``, then by text hash.

    Of rows equal in both, one stays.
    """
    marked = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    classes = store(simhash.near_duplicate_classes(marked, key="_row").groupBy("_row", "component_id")
                    .agg(F.count(F.lit(1)).alias("_rows")), "near-duplicates")
    first = F.col("_row") == F.col("component_id")
    kept = marked.join(lookup_table(classes.where(~first).select("_row")), "_row", "left_anti")
    repeated = classes.where(first & (F.col("_rows") > 1)).select("_row")
    if not repeated.isEmpty():
        repeated = lookup_table(repeated)
        kept = kept.join(repeated, "_row", "left_anti").unionByName(
            kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark; null and empty texts hold none and stay."""
    identity = F.struct(F.xxhash64("text"), F.length("text"))
    marked = docs.withColumn("_text_id", identity)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = store(contamination.find_passages(marked, items, ["_text_id"]).select("_text_id").distinct(), "leaks")
    return marked.join(lookup_table(found), "_text_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mixed to the target shares; a document may repeat, and a null text costs nothing."""
    return jobs.mixed(docs, "_epoch").select(*docs.columns)


def write_training_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Binary shards in training order; returns the index of their sequences.  Without documents it is empty."""
    return jobs.materialised(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("training shards", write_training_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), "pipeline/" + name.replace(" ", "-"))
    return docs
