WITH outputs AS (SELECT DISTINCT run_id, epoch, tx_id, split, logits FROM scorer_outputs),
last_predict AS (SELECT run_id, max(epoch) AS epoch FROM scorer_outputs WHERE split = 'predict' GROUP BY run_id),
suggestions AS (
    SELECT o.run_id, o.tx_id, o.logits, r.labels,
           r.labels[list_position(o.logits, list_max(o.logits))] AS suggested_label,
           1.0 / list_sum(list_transform(o.logits, lambda x: exp(x - list_max(o.logits)))) AS score
    FROM outputs o JOIN last_predict USING (run_id, epoch) JOIN model_runs r USING (run_id)
    WHERE o.split = 'predict' AND o.logits IS NOT NULL AND len(o.logits) = len(r.labels)
)
SELECT tx_id, list(struct_pack(run_id := run_id, label := suggested_label) ORDER BY run_id) AS suggestions,
       CAST(count(DISTINCT suggested_label) AS INTEGER) AS n_labels
FROM suggestions
GROUP BY tx_id
HAVING count(*) >= 2 AND count(DISTINCT suggested_label) >= 2
