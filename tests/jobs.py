"""The batch jobs the reference SQL describes, by query name."""

from ledgerlab.plans import evaluation, quality, reports, review, training_data

BATCH_JOBS = {
    "monthly_spend_report": reports.monthly_spend_report,
    "category_series": reports.category_series_report,
    "sql_monthly_report": reports.sql_monthly_report,
    "account_month_spend": reports.account_month_spend,
    "category_spend_share": reports.category_spend_share,
    "refunds_and_spend": reports.refunds_and_spend,
    "month_over_month_change": reports.month_over_month_change,
    "report_revisions": reports.report_revisions,
    "late_lines_by_month": reports.late_lines_by_month,
    "label_counts": reports.label_counts,
    "label_coverage_by_month": reports.label_coverage_by_month,
    "label_drift_by_month": reports.label_drift_by_month,
    "current_transactions": quality.current_transactions,
    "load_quality_report": quality.load_quality_report,
    "invalid_lines": quality.invalid_lines,
    "restated_transactions": quality.restated_transactions,
    "logit_argmax": evaluation.logit_argmax,
    "top_label_scores": evaluation.top_label_scores,
    "softmax_probabilities": evaluation.softmax_probabilities,
    "run_epoch_metrics": evaluation.run_epoch_metrics,
    "per_class_metrics": evaluation.per_class_metrics,
    "confusion_counts": evaluation.confusion_counts,
    "best_epoch_per_run": evaluation.best_epoch_per_run,
    "calibration_bins": evaluation.calibration_bins,
    "f1_by_transaction_year": evaluation.f1_by_transaction_year,
    "score_output_validation": evaluation.score_output_validation,
    "run_disagreements": evaluation.run_disagreements,
    "suggestion_mix_by_run": evaluation.suggestion_mix_by_run,
    "latest_decisions": review.latest_decisions,
    "decision_conflicts": review.decision_conflicts,
    "reviewer_activity": review.reviewer_activity,
    "invalid_decisions": review.invalid_decisions,
    "review_session_apply": review.review_session_apply,
    "low_confidence_queue": review.low_confidence_queue,
    "corrections_writeback_merge": review.corrections_writeback_merge,
    "report_with_corrections": review.report_with_corrections,
    "relabel_yield_by_month": review.relabel_yield_by_month,
    "suggestion_acceptance_rate": review.suggestion_acceptance_rate,
    "review_audit_sample": review.review_audit_sample,
    "labelled_extract_cache": training_data.labelled_extract_cache,
    "unlabelled_extract_cache": training_data.unlabelled_extract_cache,
    "label_dictionary": training_data.label_dictionary_job,
    "train_test_split": training_data.train_test_split,
    "training_label_balance": training_data.training_label_balance,
    "split_export": training_data.split_export,
}
