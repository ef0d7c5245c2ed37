WITH outputs AS (SELECT DISTINCT run_id, epoch, tx_id, split, logits FROM scorer_outputs),
valid AS (
    SELECT o.*, r.labels, list_max(o.logits) AS m
    FROM outputs o JOIN model_runs r USING (run_id)
    WHERE o.logits IS NOT NULL AND len(o.logits) = len(r.labels)
)
SELECT run_id, epoch, tx_id, split,
       struct_pack(label := labels[list_position(logits, m)],
                   score := 1.0 / list_sum(list_transform(logits, lambda x: exp(x - m)))) AS classification
FROM valid
