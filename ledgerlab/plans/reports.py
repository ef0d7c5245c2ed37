"""Spend reports over the current transaction lines.

Every job reads ``ledger_lines`` from ``data_dir`` with its declared schema,
keeps the current version of each transaction and aggregates.  Group counts
are bounded by months x categories (or accounts), so the final small steps
(positions, shares, month-over-month windows) run on aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlab.constants import REPORT_CATEGORIES
from ledgerlab.functions.dates import lag_days, month_bucket
from ledgerlab.functions.text import normalized_text
from ledgerlab.operators.current import current_lines
from ledgerlab.operators.pools import report_lines
from ledgerlab.operators.ranking import bounded_position
from ledgerlab.operators.report import MONEY, category_series, monthly_category_spend, report_order, signed_sums
from ledgerlab.sources.datasets import job_table
from ledgerlab.sources.sql import sql_source
from ledgerlab.sources.tables import read_ledger_lines


def current_ledger(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Current lines of ``ledger_lines`` with only ``columns`` read."""
    return current_lines(read_ledger_lines(spark, data_dir), columns)


def category_names(categories: Sequence[str]) -> Column:
    """The report categories as an array, in which a label's place is its number."""
    return F.array(*map(F.lit, categories)).cast("array<string>")


def category_ledger(spark: SparkSession, data_dir: str, categories: Sequence[str]) -> DataFrame:
    """``tx_date, amount, rule_based_label`` of the current lines; labels outside ``categories`` become NULL.

    Labels are carried as their number in ``categories``: with fixed-width
    columns only, the current lines are found by hash, without a sort of the
    whole ledger.
    """
    names, label = category_names(categories), F.col("rule_based_label")
    lines = read_ledger_lines(spark, data_dir).withColumn("rule_based_label", F.array_position(names, label))
    return current_lines(lines, ("tx_date", "amount", "rule_based_label")).withColumn(
        "rule_based_label", F.get(names, (label - 1).cast("int")))


def monthly_spend_report(spark: SparkSession, data_dir: str,
                         categories: Sequence[str] = REPORT_CATEGORIES,
                         output_root: str | None = None) -> DataFrame:
    """Monthly spend and transaction count of the report categories, ranked for charting.

    Written as the report table; the returned rows are read back from it.
    """
    report = monthly_category_spend(category_ledger(spark, data_dir, categories), categories)
    ranked = bounded_position(report, report_order())
    return job_table(spark, "monthly_spend_report", ranked, root=output_root)


def category_series_report(spark: SparkSession, data_dir: str,
                           categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Per category, the chart series of monthly amounts, newest first, gaps unfilled."""
    report = monthly_category_spend(category_ledger(spark, data_dir, categories), categories)
    return category_series(report).select("category", "points", "n_points")


def account_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, credits and line count per account and month, over every label."""
    cur = current_ledger(spark, data_dir, ("account_id", "tx_date", "amount"))
    return (cur.groupBy("account_id", month_bucket().alias("timebucket"))
            .agg(*signed_sums(), F.count(F.lit(1)).alias("transactions")))


def category_spend_share(spark: SparkSession, data_dir: str,
                         categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Each category's share of the month's spend across the report categories."""
    cur = category_ledger(spark, data_dir, categories)
    lines = report_lines(cur, categories).where(F.col("tx_date").isNotNull() & F.col("amount").isNotNull())
    per_cell = (lines.groupBy(month_bucket().alias("timebucket"), F.col("rule_based_label").alias("category"))
                .agg(F.sum("amount").cast(MONEY).alias("amount")))
    month_total = F.sum("amount").over(Window.partitionBy("timebucket")).cast(MONEY)
    with_total = per_cell.withColumn("month_amount", month_total)
    share = F.when(F.col("month_amount") != 0,
                   F.col("amount").cast("double") / F.col("month_amount").cast("double"))
    return with_total.withColumn("share", share)


def refunds_and_spend(spark: SparkSession, data_dir: str,
                      categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Spend and refunds shown apart per month and category, with their net."""
    cur = category_ledger(spark, data_dir, categories)
    a = F.col("amount")
    out = (report_lines(cur, categories)
           .groupBy(month_bucket().alias("timebucket"), F.col("rule_based_label").alias("category"))
           .agg(*signed_sums(),
                F.count_if(a < 0).alias("spend_lines"),
                F.count_if(a > 0).alias("refund_lines")))
    return out.select("timebucket", "category", "spend", F.col("credits").alias("refunds"),
                      (F.col("spend") + F.col("credits")).cast(MONEY).alias("net"),
                      F.col("spend_lines").cast("long"), F.col("refund_lines").cast("long"))


def month_over_month_change(spark: SparkSession, data_dir: str,
                            categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Change in each category's spend against its previous month with activity."""
    report = monthly_category_spend(category_ledger(spark, data_dir, categories), categories)
    dated = report.where(F.col("timebucket").isNotNull())
    w = Window.partitionBy("category").orderBy("timebucket")
    return dated.select(
        "category", "timebucket", "amount",
        F.lag("timebucket").over(w).alias("previous_timebucket"),
        F.lag("amount").over(w).alias("previous_amount"),
    ).withColumn("change", (F.col("amount") - F.col("previous_amount")).cast("decimal(29,2)"))


def report_revisions(spark: SparkSession, data_dir: str,
                     categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """How the monthly report changed as late and restated lines came in.

    One row per month, category and posting month (``as_of``) that changed the
    group's amount or line count, with the values the report had then.  Each
    transaction is reduced to its newest line per posting month; where a newer
    line replaces an older one, the old values leave their group and the new
    ones enter theirs.  Running totals are taken over the groups alone.
    """
    names, fields = category_names(categories), ("tx_date", "amount", "label")
    newest = (read_ledger_lines(spark, data_dir)
              .withColumn("label", F.array_position(names, F.col("rule_based_label")))
              .groupBy("tx_id", F.trunc(F.col("posted_at").cast("date"), "month").alias("posted"))
              .agg(F.max("load_id").alias("load_id"), *(F.max_by(c, "load_id").alias(c) for c in fields)))
    history = Window.partitionBy("tx_id").orderBy("posted")
    versions = (newest.select("tx_id", "posted", F.max(F.struct("load_id", *fields)).over(history).alias("now"))
                .withColumn("before", F.lag("now").over(history))
                .where(~F.col("now.load_id").eqNullSafe(F.col("before.load_id"))))
    moves = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("line")),
                    F.struct(F.lit(-1).alias("sign"), F.col("before").alias("line")))
    changes = versions.select("posted", F.inline(moves)).select("posted", "sign", "line.*").where("label > 0")
    amount, sign = F.col("amount"), F.col("sign")
    sums = (changes.groupBy(month_bucket().alias("timebucket"), "label", "posted")
            .agg(F.sum(F.when(sign > 0, amount).otherwise(-amount)).alias("amount"),
                 F.sum(F.when(amount.isNotNull(), sign)).alias("amounts"), F.sum(sign).alias("transactions")))
    so_far = Window.partitionBy("timebucket", "label").orderBy("posted")
    totals = sums.select(
        "timebucket", "label", "posted", F.sum("transactions").over(so_far).alias("transactions"),
        F.when(F.sum("amounts").over(so_far) > 0, F.sum("amount").over(so_far)).cast(MONEY).alias("amount"))
    compared = totals.withColumns({"_amount": F.lag("amount").over(so_far),
                                   "_transactions": F.lag("transactions", 1, 0).over(so_far)})
    return (compared.where(~amount.eqNullSafe(F.col("_amount")) | (F.col("transactions") != F.col("_transactions")))
            .select("timebucket", F.get(names, (F.col("label") - 1).cast("int")).alias("category"),
                    F.date_format("posted", "yyyy-MM").alias("as_of"), "amount", "transactions"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            categories: Sequence[str] = REPORT_CATEGORIES,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of spend per category (spend = -amount of debits).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across partitions; rank error is at most n / ``accuracy``.
    """
    cur = category_ledger(spark, data_dir, categories)
    spends = report_lines(cur, categories).where(F.col("amount") < 0)
    q = F.percentile_approx((-F.col("amount")).cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (spends.groupBy(F.col("rule_based_label").alias("category"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_descriptions_by_month(spark: SparkSession, data_dir: str,
                                          relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalized descriptions per month."""
    cur = current_ledger(spark, data_dir, ("tx_date", "description")).where(F.col("tx_date").isNotNull())
    norm = normalized_text("description")
    keyed = cur.select(month_bucket().alias("timebucket"), F.nullif(norm, F.lit("")).alias("text_norm"))
    return (keyed.groupBy("timebucket")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("text_norm", relative_error).cast("double").alias("distinct_est")))


def top_descriptions_by_spend(spark: SparkSession, data_dir: str, top: int = 20,
                              categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """The ``top`` normalized descriptions with the most spend per category.

    The per-category limit is a ``row_number`` filter, which Spark turns into
    a partial top-k before the shuffle, so a huge category never gathers all
    of its texts in one task.
    """
    cur = current_ledger(spark, data_dir, ("description", "amount", "rule_based_label"))
    lines = (report_lines(cur, categories)
             .select(F.col("rule_based_label").alias("category"),
                     normalized_text("description").alias("text_norm"), "amount")
             .where(F.col("text_norm").isNotNull() & (F.col("text_norm") != "")))
    a = F.col("amount")
    per_text = (lines.groupBy("category", "text_norm")
                .agg(F.coalesce(-F.sum(F.when(a < 0, a)), F.lit(0)).cast(MONEY).alias("spend"),
                     F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("category").orderBy(F.col("spend").desc(), F.col("text_norm").asc())
    ranked = per_text.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int"), "text_norm", "spend", "lines")


def late_lines_by_month(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per transaction month: current lines, late lines, largest lag and late amount."""
    cur = current_ledger(spark, data_dir, ("tx_date", "posted_at", "amount")).where(F.col("tx_date").isNotNull())
    lagged = cur.withColumn("lag_days", lag_days()).withColumn("late", F.col("lag_days") > late_after_days)
    return (lagged.groupBy(month_bucket().alias("timebucket"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("late").alias("late_lines"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.sum(F.when(F.col("late"), F.col("amount"))).cast(MONEY).alias("late_amount")))


def label_counts(spark: SparkSession, data_dir: str, sentinel: str = "Other") -> DataFrame:
    """Current lines per exact rule label (NULL as its own row) and pool membership."""
    cur = current_ledger(spark, data_dir, ("rule_based_label",))
    counts = cur.groupBy(F.col("rule_based_label").alias("label")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    pool = (F.when(F.col("label").isNull(), F.lit("none"))
            .when(F.col("label") == sentinel, F.lit("unlabelled"))
            .otherwise(F.lit("labelled")))
    return counts.select("label", "lines", (F.col("lines") / total).cast("double").alias("share"),
                         pool.alias("in_pool"))


def label_coverage_by_month(spark: SparkSession, data_dir: str, sentinel: str = "Other") -> DataFrame:
    """Per month: lines the rules labelled, left as the sentinel, or left without label."""
    cur = current_ledger(spark, data_dir, ("tx_date", "rule_based_label"))
    label = F.col("rule_based_label")
    out = (cur.groupBy(month_bucket().alias("timebucket"))
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_if(label.isNotNull() & (label != sentinel)).alias("labelled"),
                F.count_if(label == sentinel).alias("other"),
                F.count_if(label.isNull()).alias("unlabelled_null")))
    return out.withColumn("labelled_share", (F.col("labelled") / F.col("lines")).cast("double"))


def label_drift_by_month(spark: SparkSession, data_dir: str, sentinel: str = "Other") -> DataFrame:
    """Total variation distance between each month's label mix and the whole history.

    With p_all the overall shares and p_m a month's shares, labels absent in a
    month contribute p_all(l), so
    ``tv = 0.5 * (sum over present labels |p_m - p_all| + 1 - sum over present p_all)``
    and no month x label grid has to be built.
    """
    cur = current_ledger(spark, data_dir, ("tx_date", "rule_based_label")).where(F.col("tx_date").isNotNull())
    cells = (cur.groupBy(month_bucket().alias("timebucket"), F.col("rule_based_label").alias("label"))
             .agg(F.count(F.lit(1)).alias("n")))
    everything = Window.partitionBy()
    per_month = Window.partitionBy("timebucket")
    label_total = Window.partitionBy("label")
    shares = cells.select(
        "timebucket", "label", "n",
        (F.sum("n").over(label_total) / F.sum("n").over(everything)).alias("p_all"),
        (F.col("n") / F.sum("n").over(per_month)).alias("p_m"),
    )
    return (shares.groupBy("timebucket")
            .agg(F.sum("n").alias("lines"),
                 (0.5 * (F.sum(F.abs(F.col("p_m") - F.col("p_all"))) + 1 - F.sum("p_all"))).alias("tv_distance"),
                 F.coalesce(F.sum(F.when(F.col("label") == sentinel, F.col("p_m"))), F.lit(0.0)).alias("other_share"))
            .select("timebucket", F.col("lines").cast("long"), F.col("tv_distance").cast("double"),
                    F.col("other_share").cast("double")))


# The monthly report for teams that keep their reports as SQL.
MONTHLY_REPORT_SQL = """
SELECT date_format(tx_date, 'yyyy-MM') AS timebucket, rule_based_label AS category,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS amount, COUNT(*) AS transactions
FROM {transactions}
WHERE array_contains(:categories, rule_based_label)
GROUP BY ALL
ORDER BY timebucket DESC NULLS LAST, category DESC NULLS LAST
"""


def sql_monthly_report(spark: SparkSession, data_dir: str,
                       categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """The monthly report run as Spark SQL text over the current lines."""
    return sql_source(spark, MONTHLY_REPORT_SQL, {"transactions": category_ledger(spark, data_dir, categories)},
                      {"categories": F.array(*map(F.lit, categories))})
