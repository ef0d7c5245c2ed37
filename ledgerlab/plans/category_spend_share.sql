WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
cells AS (
    SELECT strftime(tx_date, '%Y-%m') AS timebucket, rule_based_label AS category,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
    FROM cur
    WHERE rule_based_label IN ('Groceries', 'Takeaway/Fastfood', 'Cafe', 'Fuel', 'Health/Pharmacy') AND tx_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT timebucket, category, amount,
       CAST(sum(amount) OVER (PARTITION BY timebucket) AS DECIMAL(28, 2)) AS month_amount,
       CASE WHEN sum(amount) OVER (PARTITION BY timebucket) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY timebucket) AS DOUBLE) END AS share
FROM cells
