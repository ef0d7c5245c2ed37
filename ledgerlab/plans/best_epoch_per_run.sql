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
support AS (SELECT run_id, epoch, true_class AS c, count(*) AS n FROM held GROUP BY run_id, epoch, true_class),
predicted AS (SELECT run_id, epoch, pred_class AS c, count(*) AS n FROM held GROUP BY run_id, epoch, pred_class),
tp AS (SELECT run_id, epoch, true_class AS c, count(*) AS n FROM held WHERE true_class = pred_class GROUP BY run_id, epoch, true_class),
per_class AS (
    SELECT s.run_id, s.epoch, s.c, s.n AS support,
           coalesce(p.n, 0) AS predicted, coalesce(t.n, 0) AS tp
    FROM support s
    LEFT JOIN predicted p ON p.run_id IS NOT DISTINCT FROM s.run_id AND p.epoch IS NOT DISTINCT FROM s.epoch AND p.c = s.c
    LEFT JOIN tp t ON t.run_id IS NOT DISTINCT FROM s.run_id AND t.epoch IS NOT DISTINCT FROM s.epoch AND t.c = s.c
),
f1 AS (
    SELECT run_id, epoch, sum(support) AS examples, sum(support * 2.0 * tp / (support + predicted)) / sum(support) AS weighted_f1
    FROM per_class GROUP BY run_id, epoch
)
SELECT run_id,
       CAST(arg_max(epoch, (weighted_f1, -epoch)) AS INTEGER) AS best_epoch,
       max(weighted_f1) AS best_f1,
       CAST(max(epoch) AS INTEGER) AS last_epoch,
       arg_max(weighted_f1, epoch) AS last_f1,
       count(*) AS epochs_scored
FROM f1 GROUP BY run_id
