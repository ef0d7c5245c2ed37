"""Review jobs on groups of 'Other' transactions with nearly the same text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlab.functions.text import normalized_text
from ledgerlab.operators.groups import connected_groups, group_links
from ledgerlab.operators.pools import distinct_labels
from ledgerlab.operators.review import latest_decision
from ledgerlab.plans.training_data import labelled_extract_cache, unlabelled_extract_cache
from ledgerlab.session import reliable_checkpoint
from ledgerlab.sources.tables import read_label_decisions


def review_groups(spark: SparkSession, data_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """Group the 'Other' transactions whose words are nearly alike, so a merchant is labelled once.

    Words with digits (card and store numbers) do not count.  Lines with the
    same words are one node of the search; a line without words stays alone.
    """
    words = F.filter(F.split("norm", " "), lambda w: (w != "") & ~w.rlike("[0-9]"))
    lines = reliable_checkpoint(
        unlabelled_extract_cache(spark, data_dir).select("tx_id", F.coalesce(normalized_text("text"), F.lit("")).alias("norm"))
        .select("tx_id", F.array_sort(F.array_distinct(words)).alias("words")))
    sets = reliable_checkpoint(lines.where(F.size("words") > 0).groupBy("words").agg(
        F.min("tx_id").alias("set_id"), F.count(F.lit(1)).alias("lines")))
    groups = connected_groups(group_links(sets, min_similarity)).withColumnRenamed("node", "set_id")
    placed = sets.join(groups, "set_id", "left").withColumn("group_id", F.coalesce("group", "set_id"))
    sizes = placed.groupBy("group_id").agg(F.sum("lines").cast("long").alias("group_lines"))
    # Stored before the join, so that the lines of one frequent text are spread over tasks.
    found = reliable_checkpoint(placed.join(sizes, "group_id").select("words", "group_id", "group_lines"))
    return lines.join(found, "words", "left").select(
        "tx_id", F.coalesce("group_id", "tx_id").alias("group_id"), F.coalesce("group_lines", F.lit(1)).alias("group_lines"))


def group_decision_spread(spark: SparkSession, data_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """Suggest the most frequent decision of each group for its undecided lines.

    A transaction's latest decision is a vote if it names a label of the
    labelled pool.
    """
    groups = reliable_checkpoint(review_groups(spark, data_dir, min_similarity).select("tx_id", "group_id"))
    decisions = latest_decision(read_label_decisions(spark, data_dir)).select("tx_id", "label")
    labels = distinct_labels(labelled_extract_cache(spark, data_dir)).withColumnRenamed("label_string", "label")
    votes = groups.join(decisions.join(labels, "label", "left_semi"), "tx_id").groupBy("group_id", "label").agg(
        F.count(F.lit(1)).alias("n"))
    first = F.row_number().over(Window.partitionBy("group_id").orderBy(F.desc("n"), "label"))
    chosen = votes.select("*", F.sum("n").over(Window.partitionBy("group_id")).alias("votes"), first.alias("place")) \
        .where("place = 1").select("group_id", "label", "votes", (F.col("n") / F.col("votes")).alias("agreement"))
    return groups.join(decisions, "tx_id", "left_anti").join(reliable_checkpoint(chosen), "group_id").select(
        "tx_id", "group_id", "label", "votes", "agreement")
