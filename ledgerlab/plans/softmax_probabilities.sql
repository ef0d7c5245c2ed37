WITH outputs AS (SELECT DISTINCT run_id, epoch, tx_id, split, logits FROM scorer_outputs),
valid AS (SELECT *, list_max(logits) AS m FROM outputs WHERE logits IS NOT NULL AND len(logits) > 0),
denominators AS (SELECT *, list_sum(list_transform(logits, lambda x: exp(x - m))) AS s FROM valid)
SELECT run_id, epoch, tx_id, list_transform(logits, lambda x: exp(x - m) / s) AS probs, 1.0 / s AS max_prob
FROM denominators
