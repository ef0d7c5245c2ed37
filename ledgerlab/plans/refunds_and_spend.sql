WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
)
SELECT strftime(tx_date, '%Y-%m') AS timebucket, rule_based_label AS category,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28, 2)) AS spend,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28, 2)) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) + coalesce(sum(amount) FILTER (WHERE amount > 0), 0)
            AS DECIMAL(28, 2)) AS net,
       count(*) FILTER (WHERE amount < 0) AS spend_lines,
       count(*) FILTER (WHERE amount > 0) AS refund_lines
FROM cur
WHERE rule_based_label IN ('Groceries', 'Takeaway/Fastfood', 'Cafe', 'Fuel', 'Health/Pharmacy')
GROUP BY 1, 2
