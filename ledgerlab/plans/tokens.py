"""Tokenizer jobs: pieces and ids per description, and vocabulary statistics.

Texts are tokenized once per row inside an Arrow-batched pandas UDF; every
count, join and padding step after that is a Spark aggregation or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlab.constants import DEFAULT_MAX_LENGTH, UNK
from ledgerlab.functions.wordpiece import WordPiece, load_vocabulary
from ledgerlab.operators.current import current_lines
from ledgerlab.operators.padding import pad_sequences
from ledgerlab.operators.pools import labelled_pool, unlabelled_pool
from ledgerlab.session import reliable_checkpoint
from ledgerlab.sources.tables import read_ledger_lines, read_model_runs, read_wordpiece_vocab


def wordpiece(spark: SparkSession, data_dir: str) -> WordPiece:
    """Tokenizer over the stored vocabulary."""
    return WordPiece(spark, load_vocabulary(read_wordpiece_vocab(spark, data_dir)))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_lines(read_ledger_lines(spark, data_dir), ("description", "rule_based_label"))


def wordpiece_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncased WordPiece pieces of each current description, without markers or truncation."""
    wp = wordpiece(spark, data_dir)
    tokens = _current(spark, data_dir).select("tx_id", wp.tokens("description").alias("_t"))
    return tokens.select("tx_id", F.col("_t.pieces").alias("pieces"), F.size("_t.pieces").cast("int").alias("n_pieces"))


def wordpiece_ids(spark: SparkSession, data_dir: str, max_length: int = DEFAULT_MAX_LENGTH) -> DataFrame:
    """Model input ids of each description: [CLS], at most max_length - 2 piece ids, [SEP]."""
    wp = wordpiece(spark, data_dir)
    tokens = _current(spark, data_dir).select("tx_id", wp.ids("description").alias("_ids"))
    n = F.size("_ids")
    return tokens.select("tx_id", wp.model_ids("_ids", max_length).alias("input_ids"), n.cast("int").alias("n_pieces"),
                         (n + 2 > max_length).alias("truncated"))


def padded_ids(spark: SparkSession, data_dir: str, max_length: int = DEFAULT_MAX_LENGTH) -> DataFrame:
    """Ids of the 'Other' lines padded to one common width, with the attention mask.

    The width is the longest unpadded row over all these lines, whatever the
    batching; tokenized rows are checkpointed so the width and the padding use
    one tokenization.
    """
    wp = wordpiece(spark, data_dir)
    others = unlabelled_pool(_current(spark, data_dir))
    ids = reliable_checkpoint(
        others.select("tx_id", wp.model_ids(wp.ids("description"), max_length).alias("input_ids")))
    return pad_sequences(ids, "input_ids", pad_id=wp.vocabulary.pad_id)


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and pool label: examples, mean and max pieces, and lines cut at the run's limit.

    Pool lines are counted per label and length first; the runs then meet that
    small table, so any number of runs costs one pass over the pool.
    """
    runs = read_model_runs(spark, data_dir).select("run_id", "max_length")
    wp = wordpiece(spark, data_dir)
    lengths = (labelled_pool(_current(spark, data_dir))
               .select(F.col("rule_based_label").alias("label_string"), F.size(wp.ids("description")).alias("n"))
               .groupBy("label_string", "n").agg(F.count(F.lit(1)).alias("lines")))
    per_label = lengths.groupBy("label_string").agg(F.collect_list(F.struct("n", "lines")).alias("_lengths"))
    cells = runs.join(per_label, F.lit(True)).select("*", F.explode("_lengths").alias("_l"))
    lines = F.col("_l.lines")
    return cells.groupBy("run_id", "label_string").agg(
        F.sum(lines).alias("examples"), (F.sum(F.col("_l.n") * lines) / F.sum(lines)).cast("double").alias("mean_pieces"),
        F.max("_l.n").cast("int").alias("max_pieces"),
        F.sum(F.when(F.col("_l.n") + 2 > F.col("max_length"), lines).otherwise(0)).cast("long").alias("truncated"))


def unknown_piece_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact rule label: lines, pieces, [UNK] pieces and lines with any [UNK]."""
    wp = wordpiece(spark, data_dir)
    rows = _current(spark, data_dir).select(F.col("rule_based_label").alias("label"),
                                            wp.tokens("description").pieces.alias("p"))
    unknown = F.size(F.filter("p", lambda x: x == F.lit(UNK)))
    rows = rows.select("label", F.size("p").alias("n"), unknown.alias("u"))
    out = rows.groupBy("label").agg(F.count(F.lit(1)).alias("lines"), F.sum("n").alias("pieces"),
                                    F.sum("u").alias("unknown"), F.count_if(F.col("u") > 0).alias("lines_with_unknown"))
    return out.select("label", "lines", F.col("pieces").cast("long"), F.col("unknown").cast("long"),
                      F.when(F.col("pieces") > 0, F.col("unknown") / F.col("pieces")).cast("double")
                      .alias("unknown_share"), F.col("lines_with_unknown").cast("long"))


def piece_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and pool lines of every vocabulary piece, zeros included.

    Each line emits one occurrence event per piece and one line event per
    distinct piece; a single partial aggregation by piece id counts both.
    """
    wp = wordpiece(spark, data_dir)
    ids = labelled_pool(_current(spark, data_dir)).select(wp.ids("description").alias("ids"))
    events = F.concat(
        F.transform("ids", lambda i: F.struct(i.alias("piece_id"), F.lit(1).alias("occ"), F.lit(0).alias("line"))),
        F.transform(F.array_distinct("ids"),
                    lambda i: F.struct(i.alias("piece_id"), F.lit(0).alias("occ"), F.lit(1).alias("line"))))
    counts = (ids.select(F.explode(events).alias("_e")).select("_e.*")
              .groupBy("piece_id").agg(F.sum("occ").alias("occurrences"), F.sum("line").alias("lines")))
    vocab = read_wordpiece_vocab(spark, data_dir)
    return vocab.join(counts, "piece_id", "left").select(
        "piece_id", "piece", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of words the vocabulary holds whole, splits into pieces, or cannot cover.

    Words are counted first; only distinct words are then cut into pieces,
    so repeated merchant names are tokenized once.
    """
    wp = wordpiece(spark, data_dir)
    words = _current(spark, data_dir).select(F.explode(wp.words("description")).alias("word"))
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    n_pieces = wp.word_piece_count("word")
    kind = F.when(n_pieces == 0, F.lit("unknown")).when(n_pieces == 1, F.lit("whole")).otherwise(F.lit("split"))
    kinds = per_word.withColumn("kind", kind).groupBy("kind").agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("occurrences").alias("occurrences"))
    all_kinds = spark.createDataFrame([("whole",), ("split",), ("unknown",)], "kind string")
    out = all_kinds.join(kinds, "kind", "left").select(
        "kind", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"))
    total = F.sum("occurrences").over(Window.partitionBy())
    return out.withColumn("share", F.when(total > 0, F.col("occurrences") / total).cast("double"))
