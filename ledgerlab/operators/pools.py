"""Pools of lines and the label dictionary.

Labels are compared exactly: case and trailing spaces count, so ``'other'``
and ``'Other '`` are labels of their own and belong to the labelled pool.  A
NULL label is in neither pool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlab.constants import REPORT_CATEGORIES, UNLABELLED
from ledgerlab.sources.datasets import sized

LABEL = "rule_based_label"


def labelled_pool(current: DataFrame, label: str = LABEL, sentinel: str = UNLABELLED) -> DataFrame:
    """Lines the rules labelled: label not NULL and not exactly the sentinel."""
    return current.where(F.col(label).isNotNull() & (F.col(label) != F.lit(sentinel)))


def unlabelled_pool(current: DataFrame, label: str = LABEL, sentinel: str = UNLABELLED) -> DataFrame:
    """Lines no rule matched: label exactly the sentinel."""
    return current.where(F.col(label) == F.lit(sentinel))


def reviewed_rows(df: DataFrame, label: str = "label_string", sentinel: str = UNLABELLED) -> DataFrame:
    """Rows whose label is no longer the sentinel after review (NULL kept)."""
    return df.where(~F.col(label).eqNullSafe(F.lit(sentinel)))


def report_lines(current: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES,
                 label: str = LABEL) -> DataFrame:
    """Lines whose label is exactly one of the report categories."""
    return current.where(F.col(label).isin(list(categories)))


def as_examples(pool: DataFrame, label: str = LABEL, text: str = "description") -> DataFrame:
    """Rename a pool to the example columns ``tx_id, label_string, text``."""
    return pool.select("tx_id", F.col(label).alias("label_string"), F.col(text).alias("text"))


def distinct_labels(pool: DataFrame, label: str = "label_string") -> DataFrame:
    """The labels present in a pool, one row each (compared exactly)."""
    return pool.select(F.col(label).alias("label_string")).distinct()


def class_count(dictionary: DataFrame) -> int:
    """Number of classes of a label dictionary."""
    return dictionary.count()


def label_dictionary(pool: DataFrame, label: str = "label_string", key: str = "tx_id") -> DataFrame:
    """Class ids 0..N-1 in order of each label's first appearance (smallest key).

    The grouping shrinks the pool to one row per label before the ids are
    numbered, so the final ranking runs over N rows only.
    """
    firsts = pool.groupBy(F.col(label).alias("label_string")).agg(F.min(key).alias("first_tx_id"))
    order = Window.orderBy("first_tx_id", "label_string")
    return firsts.select((F.row_number().over(order) - 1).cast("long").alias("label_id"),
                         "label_string", F.col("first_tx_id").cast("long"))


def encode_labels(df: DataFrame, dictionary: DataFrame, label: str = "label_string",
                  out: str = "labels") -> DataFrame:
    """Add the class id of ``label``; a label outside the dictionary is an error.

    The dictionary is stored, so that Spark broadcasts it while it is small and
    the rows keep their partitioning.
    """
    ids = sized(dictionary.select(F.col("label_string").alias("_dict_label"), F.col("label_id").alias(out)))
    joined = df.join(ids, df[label].eqNullSafe(ids["_dict_label"]), "left")
    checked = F.when(F.col("_dict_label").isNull(),
                     F.raise_error(F.concat(F.lit("label outside the dictionary: "),
                                            F.coalesce(F.col(label), F.lit("NULL")))))
    return joined.withColumn(out, F.coalesce(F.col(out), checked.cast("long"))).drop("_dict_label")


def decode_labels(df: DataFrame, dictionary: DataFrame, label_id: str = "prediction",
                  out: str = "predicted_label") -> DataFrame:
    """Add the label string of a class id (the dictionary is stored, as in :func:`encode_labels`)."""
    names = sized(dictionary.select(F.col("label_id").alias("_dict_id"), F.col("label_string").alias(out)))
    return df.join(names, df[label_id].cast("long") == names["_dict_id"], "left").drop("_dict_id")
