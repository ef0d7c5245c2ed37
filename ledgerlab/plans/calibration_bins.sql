WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
outputs AS (SELECT DISTINCT run_id, epoch, tx_id, split, logits FROM scorer_outputs),
held AS (
    SELECT o.run_id, o.epoch, o.tx_id, o.logits, r.labels, c.tx_date,
           list_position(r.labels, c.rule_based_label) - 1 AS true_class,
           list_position(o.logits, list_max(o.logits)) - 1 AS pred_class,
           list_max(o.logits) + ln(list_sum(list_transform(o.logits, lambda x: exp(x - list_max(o.logits)))))
               - o.logits[list_position(r.labels, c.rule_based_label)] AS row_loss
    FROM outputs o JOIN model_runs r USING (run_id) JOIN cur c USING (tx_id)
    WHERE o.split = 'test' AND o.logits IS NOT NULL AND len(o.logits) = len(r.labels)
      AND list_position(r.labels, c.rule_based_label) IS NOT NULL
),
last_epoch AS (SELECT run_id, max(epoch) AS epoch FROM scorer_outputs WHERE split = 'test' GROUP BY run_id),
last_held AS (SELECT h.* FROM held h JOIN last_epoch USING (run_id, epoch)),
scored AS (
    SELECT run_id, epoch, true_class = pred_class AS hit,
           1.0 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS score
    FROM last_held
)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin,
       count(*) AS examples, avg(score) AS mean_score, avg(CAST(hit AS DOUBLE)) AS accuracy,
       avg(score) - avg(CAST(hit AS DOUBLE)) AS gap
FROM scored
GROUP BY 1, 2, 3
