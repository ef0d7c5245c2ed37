WITH checked AS (
    SELECT tx_id, load_id, count(*) AS copies, any_value(tx_date) AS tx_date, any_value(amount) AS amount,
           any_value(description) AS description, any_value(rule_based_label) AS rule_based_label
    FROM ledger_lines GROUP BY tx_id, load_id
),
flags AS (
    SELECT tx_id, load_id, copies,
           list_filter([
               CASE WHEN description IS NULL OR regexp_matches(description, '^\s*$') THEN 'blank_description' END,
               CASE WHEN rule_based_label IS NOT NULL AND rule_based_label NOT IN ('Groceries', 'Takeaway/Fastfood', 'Cafe', 'Fuel', 'Health/Pharmacy', 'Utilities', 'Transfer', 'Other') THEN 'nonstandard_label' END,
               CASE WHEN amount IS NULL THEN 'null_amount' END,
               CASE WHEN rule_based_label IS NULL THEN 'null_label' END,
               CASE WHEN tx_date IS NULL THEN 'null_tx_date' END], lambda x: x IS NOT NULL) AS reasons
    FROM checked
)
SELECT tx_id, load_id, reasons, copies FROM flags WHERE len(reasons) > 0
