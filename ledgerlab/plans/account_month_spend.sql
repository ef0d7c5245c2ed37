WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
)
SELECT account_id, strftime(tx_date, '%Y-%m') AS timebucket,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28, 2)) AS spend,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28, 2)) AS credits,
       count(*) AS transactions
FROM cur
GROUP BY 1, 2
