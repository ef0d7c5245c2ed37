WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
lagged AS (
    SELECT strftime(tx_date, '%Y-%m') AS timebucket, amount,
           date_diff('day', tx_date, CAST(posted_at AS DATE)) AS lag_days
    FROM cur WHERE tx_date IS NOT NULL
)
SELECT timebucket, count(*) AS lines,
       count(*) FILTER (WHERE lag_days > 7) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       CAST(sum(amount) FILTER (WHERE lag_days > 7) AS DECIMAL(28, 2)) AS late_amount
FROM lagged
GROUP BY 1
