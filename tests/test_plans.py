"""Physical plans: pruned scans, no Python where SQL suffices, bounded broadcasts."""

from __future__ import annotations

from ledgerlab.plans import evaluation, reports, review


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns_without_python(spark, sf001):
    from ledgerlab.constants import REPORT_CATEGORIES
    from ledgerlab.operators.report import monthly_category_spend

    plan = _plan(monthly_category_spend(reports.category_ledger(spark, sf001, REPORT_CATEGORIES)))
    assert "ReadSchema: struct<tx_id:bigint,load_id:bigint,tx_date:date,amount:decimal(18,2),rule_based_label:string>" in plan
    assert "EvalPython" not in plan
    assert "partial_max_by" in plan
    assert "Sort" not in plan  # neither the lines nor their aggregation are sorted


def test_sql_expressible_jobs_stay_in_the_jvm(spark, sf001):
    for job in (reports.label_counts, reports.account_month_spend, evaluation.run_epoch_metrics,
                evaluation.top_label_scores, review.latest_decisions):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_run_registry_is_broadcast(spark, sf001):
    plan = _plan(evaluation.top_label_scores(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "model_runs.parquet" in plan
