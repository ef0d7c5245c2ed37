"""Clean transaction table, feed validation and description checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlab.constants import UNLABELLED
from ledgerlab.functions.text import normalized_text
from ledgerlab.operators.current import current_with_history
from ledgerlab.operators.pools import labelled_pool, unlabelled_pool
from ledgerlab.operators.sampling import train_test_split
from ledgerlab.operators.validation import invalid_lines as invalid_line_rows
from ledgerlab.operators.validation import load_quality
from ledgerlab.plans.reports import current_ledger
from ledgerlab.session import reliable_checkpoint, work_dir
from ledgerlab.sources.datasets import job_table, write_table
from ledgerlab.sources.tables import read_ledger_lines


def current_transactions(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The clean transaction table: latest version of each transaction, values untouched.

    Adds ``versions`` (distinct loads) and ``lines`` (all deliveries), writes
    the table and returns it as read back.
    """
    current = current_with_history(read_ledger_lines(spark, data_dir))
    return job_table(spark, "current_transactions", current, root=output_root)


def load_quality_report(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Per feed load, the number of lines failing each validation check (written)."""
    report = load_quality(read_ledger_lines(spark, data_dir))
    return job_table(spark, "load_quality_report", report, root=output_root)


def invalid_lines(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Quarantine of the failing lines, one row per distinct line with its reasons (written)."""
    rows = invalid_line_rows(read_ledger_lines(spark, data_dir))
    return job_table(spark, "invalid_lines", rows, root=output_root)


def restated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, and which fields changed between versions.

    Copies of one load are collapsed first (map-side), then the first and last
    versions are picked per transaction with ``min_by``/``max_by``.
    """
    lines = read_ledger_lines(spark, data_dir).select("tx_id", "load_id", "amount", "rule_based_label",
                                                      "description")
    per_version = (lines.groupBy("tx_id", "load_id")
                   .agg(F.count(F.lit(1)).alias("_copies"),
                        F.any_value(F.struct("amount", "rule_based_label", "description")).alias("_v")))
    per_tx = (per_version.groupBy("tx_id")
              .agg(F.sum("_copies").alias("lines"),
                   F.count(F.lit(1)).alias("versions"),
                   F.min("load_id").alias("first_load_id"),
                   F.max("load_id").alias("last_load_id"),
                   F.min_by("_v", "load_id").alias("_first"),
                   F.max_by("_v", "load_id").alias("_last"))
              .where(F.col("lines") > 1))

    def changed(field: str):
        return ~F.col("_first." + field).eqNullSafe(F.col("_last." + field))

    return per_tx.select("tx_id", F.col("lines").cast("long"), F.col("versions").cast("long"),
                         "first_load_id", "last_load_id",
                         changed("amount").alias("amount_changed"),
                         changed("rule_based_label").alias("label_changed"),
                         changed("description").alias("description_changed"))


def normalized_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized description of each current transaction."""
    cur = current_ledger(spark, data_dir, ("description",))
    return cur.select("tx_id", normalized_text("description").alias("text_norm"))


def _pool_texts(pool: DataFrame) -> DataFrame:
    return (pool.select("tx_id", "rule_based_label", normalized_text("description").alias("text_norm"))
            .where(F.col("text_norm").isNotNull() & (F.col("text_norm") != "")))


def rule_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized descriptions that the rules gave two or more different labels.

    The label set per text is bounded by the number of distinct labels, not by
    the number of lines sharing the text.
    """
    pool = labelled_pool(current_ledger(spark, data_dir, ("description", "rule_based_label")))
    per_text = (_pool_texts(pool).groupBy("text_norm")
                .agg(F.array_sort(F.collect_set("rule_based_label")).alias("labels"),
                     F.count(F.lit(1)).alias("lines")))
    return per_text.where(F.size("labels") >= 2)


def description_majority_suggest(spark: SparkSession, data_dir: str,
                                 sentinel: str = UNLABELLED) -> DataFrame:
    """Model-free suggestion for 'Other' lines: the majority rule label of the same text.

    Pool lines are counted per (text, label), reduced by one aggregation to
    one row per text (most frequent label, ties to the smallest label), stored,
    and joined to the unlabelled lines by text; being stored, a hot text's
    lines can be spread over tasks.
    """
    cur = current_ledger(spark, data_dir, ("description", "rule_based_label"))
    cells = (_pool_texts(labelled_pool(cur, sentinel=sentinel))
             .groupBy("text_norm", "rule_based_label").agg(F.count(F.lit(1)).alias("n")))
    # Most frequent label first, then the smallest label: the minimum of (-n, label).
    best = F.min_by(F.struct("n", "rule_based_label"), F.struct(-F.col("n"), F.col("rule_based_label")))
    per_text = reliable_checkpoint(
        cells.groupBy("text_norm").agg(best.alias("_best"), F.sum("n").alias("support"))
        .select("text_norm", F.col("_best.rule_based_label").alias("suggested_label"), F.col("support").cast("long"),
                (F.col("_best.n") / F.col("support")).cast("double").alias("agreement")))
    others = _pool_texts(unlabelled_pool(cur, sentinel=sentinel)).select("tx_id", "text_norm")
    return others.join(per_text, "text_norm").select("tx_id", "text_norm", "suggested_label", "support",
                                                     "agreement")


def _line_words() -> Column:
    """The distinct normalized words of a description."""
    return F.array_remove(F.array_distinct(F.split(normalized_text("description"), " ")), "")


def _keyword_rules(current: DataFrame, min_lines: int, min_precision: float) -> DataFrame:
    """The candidate rules of the current lines, with ``agreeing``: the train lines that have the rule's label."""
    lines = (train_test_split(labelled_pool(current)).drop("position")
             .unionByName(unlabelled_pool(current).withColumn("split", F.lit("other"))))
    words = lines.select(F.col("rule_based_label").alias("label"), "split", F.explode(_line_words()).alias("word"))
    cells = words.groupBy("word", "label").agg(
        *(F.count_if(F.col("split") == part).alias(part) for part in ("train", "test", "other")))
    # Most train lines first, then the smallest label.
    best = F.min_by(F.struct("label", "train", "test"), F.struct(-F.col("train"), F.col("label")))
    per_word = cells.groupBy("word").agg(best.alias("_best"), F.sum("train").alias("lines"),
                                         F.sum("test").alias("test_lines"), F.sum("other").alias("other_lines"))
    precision = F.col("_best.train") / F.col("lines")
    return (per_word.where((F.col("lines") >= min_lines) & (precision >= min_precision))
            .select("word", "_best.label", "lines", precision.alias("precision"), "test_lines",
                    F.when(F.col("test_lines") > 0, F.col("_best.test") / F.col("test_lines")).alias("test_precision"),
                    "other_lines", F.col("_best.train").alias("agreeing")))


def rule_candidates(spark: SparkSession, data_dir: str, min_lines: int = 20,
                    min_precision: float = 0.95) -> DataFrame:
    """Words that would make good keyword rules, with their effect on held-out and 'Other' lines.

    A word qualifies when at least ``min_lines`` train lines hold it and at
    least ``min_precision`` of them share one label.  Lines are counted per
    word and label first, so a frequent word is a few rows when words are
    compared.
    """
    current = reliable_checkpoint(current_ledger(spark, data_dir, ("description", "rule_based_label")))
    return _keyword_rules(current, min_lines, min_precision).drop("agreeing")


def exact_share(part: Column, whole: Column) -> Column:
    """``part / whole`` as digits in base 10^9, which order the shares of up to 10^9 lines exactly."""
    digits = []
    for _ in range(3):
        digits.append(F.call_function("div", part, whole))
        part = F.lit(10**9) * (part % whole)
    return F.array(*digits)


def keyword_rules_apply(spark: SparkSession, data_dir: str, min_lines: int = 20, min_precision: float = 0.95,
                        output_root: str | None = None) -> DataFrame:
    """'Other' lines labelled by the candidate rules; the most precise matching rule wins.

    Ties go to the rule with more lines, then to the smallest word.  ``rules``
    counts the matching rules, ``conflict`` tells that they disagree.  The
    rules and the labelled lines are stored beside each other, so that every
    label can be traced to the rule as it was.
    """
    root = output_root or f"{work_dir(spark)}/tables/keyword_rules_apply"
    current = reliable_checkpoint(current_ledger(spark, data_dir, ("description", "rule_based_label")))
    rules = write_table(_keyword_rules(current, min_lines, min_precision), f"{root}/rules")
    wrong = exact_share(F.col("lines") - F.col("agreeing"), F.col("lines"))
    rank = F.struct(wrong, -F.col("lines"), F.col("word"))
    words = unlabelled_pool(current).select("tx_id", F.explode(_line_words()).alias("word"))
    labelled = (words.join(rules.select("word", "label", rank.alias("_rank")), "word").groupBy("tx_id")
                .agg(F.min_by(F.struct("word", "label"), "_rank").alias("_rule"), F.count(F.lit(1)).alias("rules"),
                     (F.min("label") != F.max("label")).alias("conflict"))
                .select("tx_id", "_rule.word", "_rule.label", "rules", "conflict"))
    return write_table(labelled, f"{root}/lines")


def uncovered_descriptions(spark: SparkSession, data_dir: str, top: int = 50,
                           sentinel: str = UNLABELLED) -> DataFrame:
    """The ``top`` normalized descriptions the rules most often leave as 'Other'.

    Ranked by current 'Other' lines with the text (ties by text in code-point
    order), with their spend and their share of the unlabelled pool; the
    texts where a new rule would label the most lines.  The ranking is a
    global top-k: each partition keeps its best ``top`` texts before the
    final merge, so no task sees more than that many rows per partition.
    """
    cur = current_ledger(spark, data_dir, ("description", "amount", "rule_based_label"))
    others = unlabelled_pool(cur, sentinel=sentinel)
    texts = (others.select(normalized_text("description").alias("text_norm"), "amount")
             .where(F.col("text_norm").isNotNull() & (F.col("text_norm") != "")))
    a = F.col("amount")
    per_text = texts.groupBy("text_norm").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(-F.sum(F.when(a < 0, a)), F.lit(0)).cast("decimal(28,2)").alias("spend"))
    best = per_text.orderBy(F.col("lines").desc(), F.col("text_norm").asc()).limit(top)
    pool_size = others.count()
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("lines").desc(),
                                                                        F.col("text_norm").asc())))
    return ranked.select(F.col("rank").cast("int"), "text_norm", "lines", "spend",
                         (F.col("lines") / F.lit(max(pool_size, 1))).cast("double").alias("share_of_other"))
