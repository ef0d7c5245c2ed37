WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
pool AS (
    SELECT tx_id, rule_based_label AS label_string, description AS text FROM cur
    WHERE rule_based_label IS NOT NULL AND rule_based_label <> 'Other'
),
firsts AS (SELECT label_string, min(tx_id) AS first_tx_id FROM pool GROUP BY label_string)
SELECT row_number() OVER (ORDER BY first_tx_id) - 1 AS label_id, label_string, first_tx_id FROM firsts
