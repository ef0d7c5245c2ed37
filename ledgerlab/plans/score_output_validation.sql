WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
outputs AS (SELECT DISTINCT run_id, epoch, tx_id, split, logits FROM scorer_outputs),
checked AS (
    SELECT o.run_id, o.epoch, o.tx_id, o.split, o.logits, r.labels, r.epochs, c.rule_based_label,
           c.tx_id IS NOT NULL AS known
    FROM outputs o LEFT JOIN model_runs r USING (run_id) LEFT JOIN cur c ON c.tx_id = o.tx_id
),
counts AS (
    SELECT run_id, count(*) AS distinct_rows,
           count(*) FILTER (WHERE logits IS NULL) AS null_logits,
           count(*) FILTER (WHERE logits IS NOT NULL AND (labels IS NULL OR len(logits) <> len(labels))) AS bad_length,
           count(*) FILTER (WHERE NOT known) AS missing_tx,
           count(*) FILTER (WHERE epoch < 1 OR coalesce(epoch > epochs, false)) AS epoch_out_of_range,
           count(*) FILTER (WHERE split = 'test' AND NOT coalesce(list_contains(labels, rule_based_label), false))
               AS test_label_outside,
           count(*) FILTER (WHERE split = 'predict' AND NOT coalesce(rule_based_label = 'Other', false))
               AS predict_not_other
    FROM checked GROUP BY run_id
),
raw AS (SELECT run_id, count(*) AS rows FROM scorer_outputs GROUP BY run_id)
SELECT run_id, rows, distinct_rows, null_logits, bad_length, missing_tx, epoch_out_of_range, test_label_outside,
       predict_not_other
FROM raw JOIN counts USING (run_id)
