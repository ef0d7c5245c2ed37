"""Training data: pool extracts, label dictionary, seeded split and tokenized examples."""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlab.constants import DEFAULT_MAX_LENGTH, DEFAULT_SEED, DEFAULT_TEST_SIZE, UNLABELLED
from ledgerlab.functions.text import normalized_text
from ledgerlab.functions.wordpiece import WordPiece, load_vocabulary
from ledgerlab.operators.batches import map_batches
from ledgerlab.operators.current import current_lines
from ledgerlab.operators.padding import length_batches, pad_sequences
from ledgerlab.operators.pools import as_examples, encode_labels, label_dictionary, labelled_pool, unlabelled_pool
from ledgerlab.operators.sampling import group_split
from ledgerlab.operators.sampling import train_test_split as seeded_split
from ledgerlab.session import reliable_checkpoint, work_dir
from ledgerlab.sources.buckets import BucketTable, buckets_for
from ledgerlab.sources.datasets import (
    cached_dataset,
    job_table,
    load_dataset,
    location_key,
    new_attempt,
    save_dataset,
    save_if_changed,
)
from ledgerlab.sources.tables import read_ledger_lines, read_wordpiece_vocab, table_path
from ledgerlab.streaming.batches import read_batches, write_batch


def source_key(data_dir: str) -> str:
    """Short stable name of a source folder, used to key extracts by their source."""
    return location_key(data_dir)


def extract_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a named extract of the tables in ``data_dir``."""
    return f"{work_dir(spark)}/extracts/{name}-{source_key(data_dir)}"


def _pool_examples(spark: SparkSession, data_dir: str, labelled: bool) -> DataFrame:
    current = current_lines(read_ledger_lines(spark, data_dir), ("description", "rule_based_label"))
    pool = labelled_pool(current) if labelled else unlabelled_pool(current)
    return as_examples(pool)


def labelled_extract_cache(spark: SparkSession, data_dir: str, cache_root: str | None = None,
                           refresh: bool = False) -> DataFrame:
    """Labelled pool as ``tx_id, label_string, text``, stored once and reused.

    A complete stored extract is read without touching the source; an
    interrupted one is ignored and rebuilt; ``refresh`` forces a rebuild.
    """
    root = cache_root or extract_root(spark, data_dir, "labelled_pool")
    return cached_dataset(spark, root, lambda: _pool_examples(spark, data_dir, True), refresh)


def unlabelled_extract_cache(spark: SparkSession, data_dir: str, cache_root: str | None = None,
                             refresh: bool = False) -> DataFrame:
    """Unlabelled ('Other') pool as ``tx_id, label_string, text``, stored once and reused."""
    root = cache_root or extract_root(spark, data_dir, "unlabelled_pool")
    return cached_dataset(spark, root, lambda: _pool_examples(spark, data_dir, False), refresh)


def label_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids of the labelled pool's labels, numbered by each label's smallest tx_id."""
    return label_dictionary(_pool_examples(spark, data_dir, True))


def split_pool(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
               test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Labelled pool examples with their shuffle ``position`` and ``split``."""
    return seeded_split(_pool_examples(spark, data_dir, True), seed, test_size)


def split_labels(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """:func:`split_pool` without the texts, which are then never read."""
    current = current_lines(read_ledger_lines(spark, data_dir), ("rule_based_label",))
    pool = labelled_pool(current).select("tx_id", F.col("rule_based_label").alias("label_string"))
    return seeded_split(pool, seed, test_size)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Seeded shuffle position and train/test split of every labelled pool line."""
    return split_labels(spark, data_dir, seed, test_size).select("tx_id", "position", "split")


def training_label_balance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Examples per label in each split, and their share of the split."""
    split = split_labels(spark, data_dir, seed, test_size)
    cells = split.groupBy("split", "label_string").agg(F.count(F.lit(1)).alias("examples"))
    split_total = F.sum("examples").over(Window.partitionBy("split"))
    return cells.select("split", "label_string", "examples",
                        (F.col("examples") / split_total).cast("double").alias("share"))


def split_text_overlap(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Test examples whose normalized text also occurs in the train split.

    Train texts are reduced to one row per text (match count and the set of
    labels, bounded by the label count) before the join with the test rows.
    """
    split = split_pool(spark, data_dir, seed, test_size)

    def normalized(part: str) -> DataFrame:
        rows = split.where(F.col("split") == part).withColumn("text_norm", normalized_text("text"))
        return rows.where(F.col("text_norm").isNotNull() & (F.col("text_norm") != ""))

    # Stored before the join, so that the rows of one hot text can be spread over tasks.
    train = reliable_checkpoint(
        normalized("train").groupBy("text_norm")
        .agg(F.count(F.lit(1)).alias("train_matches"), F.collect_set("label_string").alias("_labels")))
    test = normalized("test").select("tx_id", "text_norm", "label_string")
    return test.join(train, "text_norm").select(
        "tx_id", "text_norm", "train_matches",
        F.array_contains("_labels", F.col("label_string")).alias("same_label"))


def split_export(spark: SparkSession, data_dir: str, export_root: str | None = None,
                 seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Write the seeded train and test splits to a folder partitioned by split.

    The newest attempt in this export's own folder is the current export.  A
    run with unchanged rows writes nothing; the rows are returned as read back.
    """
    root = export_root or f"{work_dir(spark)}/exports/splits-{source_key(data_dir)}"
    rows = split_pool(spark, data_dir, seed, test_size).select("tx_id", "split", "label_string", "text")
    path = save_if_changed(rows, root, partition_by=("split",))
    return load_dataset(spark, path).select("tx_id", "split", "label_string", "text")


NUMBER = re.compile("[0-9]+")
MASKED = T.StructType([T.StructField("text", T.StringType()), T.StructField("numbers", T.LongType())])


def mask_numbers(batch: pd.DataFrame) -> dict[str, list]:
    """``text`` with every run of digits 0-9 as one '#', and ``numbers``, how many there were."""
    masked = [NUMBER.subn("#", t) if isinstance(t, str) else (None, 0) for t in batch["text"]]
    return {"text": [t for t, _ in masked], "numbers": [n for _, n in masked]}


def custom_text_preparation(spark: SparkSession, data_dir: str,
                            prepare: Callable[[pd.DataFrame], pd.DataFrame | dict] = mask_numbers,
                            added: T.StructType = MASKED, output_root: str | None = None) -> DataFrame:
    """The labelled pool with its texts prepared by a function of the caller's, stored for training.

    ``prepare`` gets batches of ``tx_id, label_string, text`` and returns the
    columns of ``added``, a value per row; they replace those of the same name.
    Card and store numbers are masked by default.
    """
    prepared = map_batches(_pool_examples(spark, data_dir, True), prepare, added)
    return job_table(spark, "prepared_pool", prepared, root=output_root)


def encoded_examples(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     test_size: float = DEFAULT_TEST_SIZE, max_length: int = DEFAULT_MAX_LENGTH,
                     pool: DataFrame | None = None) -> tuple[DataFrame, DataFrame, WordPiece]:
    """Split, label-encoded and tokenized examples of a labelled pool, not padded.

    Returns ``(examples, dictionary, tokenizer)``.  The dictionary is built on
    the whole pool before the split.  The rows are checkpointed, so that all
    that follows comes from one tokenization.
    """
    pool = pool if pool is not None else labelled_extract_cache(spark, data_dir)
    dictionary = reliable_checkpoint(label_dictionary(pool))
    wp = WordPiece(spark, load_vocabulary(read_wordpiece_vocab(spark, data_dir)))
    encoded = encode_labels(seeded_split(pool, seed, test_size), dictionary)
    tokens = reliable_checkpoint(encoded.select(
        "tx_id", "split", "position", "label_string", "text", "labels",
        wp.model_ids(wp.ids("text"), max_length).alias("input_ids")))
    return tokens, dictionary, wp


def training_examples_build(spark: SparkSession, data_dir: str, output_root: str | None = None,
                            seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE,
                            max_length: int = DEFAULT_MAX_LENGTH) -> DataFrame:
    """Tokenized, label-encoded train and test examples, stored with their dictionary.

    The labelled pool comes from (or is written to) its extract folder; the
    examples are written partitioned by split next to the dictionary.  Each
    split is padded and written on its own, so that padded rows are never sorted.
    """
    tokens, dictionary, wp = encoded_examples(spark, data_dir, seed, test_size, max_length)
    root = output_root or f"{work_dir(spark)}/tables/training_examples-{source_key(data_dir)}"
    path = new_attempt(root)
    save_dataset(dictionary, path + "/dictionary")
    for split in ("train", "test"):
        rows = tokens.where(F.col("split") == split).drop("split")
        save_dataset(pad_sequences(rows, "input_ids", pad_id=wp.vocabulary.pad_id), f"{path}/examples/split={split}")
    return load_dataset(spark, path + "/examples").select(*tokens.columns, "attention_mask")


def padded_batches(spark: SparkSession, data_dir: str, batch_size: int = 16, output_root: str | None = None,
                   seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE,
                   max_length: int = DEFAULT_MAX_LENGTH) -> DataFrame:
    """The training examples in batches of similar length, each padded to its own longest text.

    They are stored by split with the rows of a batch side by side, so that a
    trainer reads one batch after the other.
    """
    tokens, _, wp = encoded_examples(spark, data_dir, seed, test_size, max_length)
    batches = length_batches(tokens.select("tx_id", "split", "labels", "input_ids"), batch_size,
                             pad_id=wp.vocabulary.pad_id)
    ordered = batches.repartitionByRange("split", "batch").sortWithinPartitions("split", "batch", "tx_id")
    return job_table(spark, f"padded_batches-{source_key(data_dir)}", ordered.select(
        "tx_id", "split", "batch", "labels", "input_ids", "attention_mask"), ("split",), output_root)


def text_group_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Train/test split of the labelled pool in which equal texts, after normalization, are never on both sides."""
    norm = _pool_examples(spark, data_dir, True).select("tx_id", normalized_text("text").alias("norm"))
    keyed = reliable_checkpoint(norm.select("tx_id", F.coalesce(F.nullif("norm", F.lit("")), F.col("tx_id").cast(
        "string")).alias("group_key")))
    return group_split(keyed, "group_key", seed, test_size)


EXTRACT_CHANGE = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("tx_id", T.LongType()),
                               T.StructField("change", T.StringType()), T.StructField("label_string", T.StringType()),
                               T.StructField("text", T.StringType())])


def maintained_extract(spark: SparkSession, data_dir: str, root: str | None = None) -> BucketTable:
    """The labelled extract kept current by :func:`extract_change_log`: each transaction's last change."""
    root = root or extract_root(spark, data_dir, "maintained_pool")
    return BucketTable(spark, f"{root}/extract", EXTRACT_CHANGE, buckets_for(spark, table_path(data_dir, "ledger_lines")))


def extract_change_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored labelled extract up to date and return the log of all changes to it.

    Only loads newer than the last one taken in are read.  A transaction is
    'added', 'changed' or 'removed' by the load after which its extract row
    differs from the one before.  Without new loads nothing is written.
    """
    root = root or extract_root(spark, data_dir, "maintained_pool")
    extract = maintained_extract(spark, data_dir, root)
    lines = read_ledger_lines(spark, data_dir).select("load_id", "tx_id", "rule_based_label", "description")
    if extract.batch is not None:
        lines = lines.where(F.col("load_id") > extract.batch)
    last = lines.agg(F.max("load_id")).first()[0]
    if last is not None:
        in_pool = F.col("rule_based_label").isNotNull() & (F.col("rule_based_label") != F.lit(UNLABELLED))
        versions = lines.distinct().select("load_id", "tx_id", F.when(in_pool, F.struct(
            F.col("rule_based_label").alias("label_string"), F.col("description").alias("text"))).alias("row"))
        stored = extract.read().select(
            F.lit(None).cast("long").alias("load_id"), "tx_id",
            F.when(F.col("change") != "removed", F.struct("label_string", "text")).alias("row"))
        # What is stored comes first: it has no load here.
        known = stored.join(versions.select("tx_id").distinct(), "tx_id", "left_semi").select("load_id", "tx_id", "row")
        before = F.lag("row").over(Window.partitionBy("tx_id").orderBy(F.asc_nulls_first("load_id")))
        change = F.when(F.col("row").eqNullSafe(F.col("before")), None).when(F.col("before").isNull(), "added") \
            .when(F.col("row").isNull(), "removed").otherwise("changed")
        changes = versions.unionByName(known).withColumn("before", before).where(F.col("load_id").isNotNull()).select(
            "load_id", "tx_id", change.alias("change"), "row.label_string", "row.text").where(F.col("change").isNotNull())
        # Keyed by where it starts: a run cut short before the extract is stored is replaced by the next one.
        path = write_batch(changes, f"{root}/log", 0 if extract.batch is None else extract.batch + 1)
        extract.upsert(extract.newer_rows(load_dataset(spark, path, EXTRACT_CHANGE)), last)
    return read_batches(spark, f"{root}/log", EXTRACT_CHANGE)
