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
yearly AS (SELECT *, strftime(tx_date, '%Y') AS year FROM last_held),
support AS (SELECT run_id, year, true_class AS c, count(*) AS n FROM yearly GROUP BY run_id, year, true_class),
predicted AS (SELECT run_id, year, pred_class AS c, count(*) AS n FROM yearly GROUP BY run_id, year, pred_class),
tp AS (SELECT run_id, year, true_class AS c, count(*) AS n FROM yearly WHERE true_class = pred_class GROUP BY run_id, year, true_class),
per_class AS (
    SELECT s.run_id, s.year, s.c, s.n AS support,
           coalesce(p.n, 0) AS predicted, coalesce(t.n, 0) AS tp
    FROM support s
    LEFT JOIN predicted p ON p.run_id IS NOT DISTINCT FROM s.run_id AND p.year IS NOT DISTINCT FROM s.year AND p.c = s.c
    LEFT JOIN tp t ON t.run_id IS NOT DISTINCT FROM s.run_id AND t.year IS NOT DISTINCT FROM s.year AND t.c = s.c
),
f1 AS (
    SELECT run_id, year, sum(support) AS examples, sum(support * 2.0 * tp / (support + predicted)) / sum(support) AS weighted_f1
    FROM per_class GROUP BY run_id, year
)
SELECT run_id, year, CAST(examples AS BIGINT) AS examples, weighted_f1 FROM f1
