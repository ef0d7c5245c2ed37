WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
)
SELECT tx_id, rule_based_label AS label_string, description AS text FROM cur WHERE rule_based_label = 'Other'
