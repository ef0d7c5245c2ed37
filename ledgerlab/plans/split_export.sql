WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
pool AS (
    SELECT tx_id, rule_based_label AS label_string, description AS text FROM cur
    WHERE rule_based_label IS NOT NULL AND rule_based_label <> 'Other'
),
shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(tx_id AS VARCHAR)), tx_id) AS position FROM pool
),
split AS (
    SELECT *, CASE WHEN position <= ceil((SELECT count(*) FROM pool) / 10.0) THEN 'test' ELSE 'train' END AS split
    FROM shuffled
)
SELECT tx_id, split, label_string, text FROM split
