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
epochs AS (SELECT DISTINCT run_id, epoch FROM held),
grid AS (
    SELECT e.run_id, e.epoch, generate_subscripts(r.labels, 1) - 1 AS c, unnest(r.labels) AS label
    FROM epochs e JOIN model_runs r USING (run_id)
),
cells AS (
    SELECT g.run_id, g.epoch, g.label,
           (SELECT count(*) FROM held h WHERE h.run_id = g.run_id AND h.epoch = g.epoch AND h.true_class = g.c) AS support,
           (SELECT count(*) FROM held h WHERE h.run_id = g.run_id AND h.epoch = g.epoch AND h.pred_class = g.c) AS predicted,
           (SELECT count(*) FROM held h WHERE h.run_id = g.run_id AND h.epoch = g.epoch AND h.true_class = g.c
                AND h.pred_class = g.c) AS tp
    FROM grid g
)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, label, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / CAST(predicted AS DOUBLE) END AS precision,
       CASE WHEN support > 0 THEN tp / CAST(support AS DOUBLE) END AS recall,
       CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) END AS f1
FROM cells
