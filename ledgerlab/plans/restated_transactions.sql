WITH versions AS (
    SELECT tx_id, load_id, count(*) AS copies, any_value(amount) AS amount,
           any_value(rule_based_label) AS label, any_value(description) AS description
    FROM ledger_lines GROUP BY tx_id, load_id
),
per_tx AS (
    SELECT tx_id, sum(copies) AS lines, count(*) AS versions, min(load_id) AS first_load_id,
           max(load_id) AS last_load_id,
           arg_min(struct_pack(amount := amount, label := label, description := description), load_id) AS f,
           arg_max(struct_pack(amount := amount, label := label, description := description), load_id) AS l
    FROM versions GROUP BY tx_id
)
SELECT tx_id, CAST(lines AS BIGINT) AS lines, versions, first_load_id, last_load_id,
       f.amount IS DISTINCT FROM l.amount AS amount_changed,
       f.label IS DISTINCT FROM l.label AS label_changed,
       f.description IS DISTINCT FROM l.description AS description_changed
FROM per_tx WHERE lines > 1
