WITH outputs AS (SELECT DISTINCT run_id, epoch, tx_id, split, logits FROM scorer_outputs),
valid AS (SELECT *, list_max(logits) AS m FROM outputs WHERE logits IS NOT NULL AND len(logits) > 0)
SELECT run_id, epoch, tx_id, split, CAST(list_position(logits, m) - 1 AS INTEGER) AS class_id,
       len(list_filter(logits, lambda x: x = m)) >= 2 AS tied
FROM valid
