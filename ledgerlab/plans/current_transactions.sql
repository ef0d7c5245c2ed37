WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
history AS (SELECT tx_id, count(DISTINCT load_id) AS versions, count(*) AS lines FROM ledger_lines GROUP BY tx_id)
SELECT c.tx_id, c.load_id, c.account_id, c.tx_date, c.posted_at, c.description, c.amount, c.rule_based_label,
       h.versions, h.lines
FROM cur c JOIN history h USING (tx_id)
