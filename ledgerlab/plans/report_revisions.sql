-- The report of every posting month, built anew from all lines posted so far, next to that of the month before.
WITH months AS (SELECT DISTINCT date_trunc('month', posted_at) AS posted FROM ledger_lines),
versions AS (
  SELECT posted, tx_id,
         arg_max(struct_pack(tx_date := tx_date, amount := amount, label := rule_based_label), load_id) AS line
  FROM months JOIN ledger_lines ON date_trunc('month', posted_at) <= posted
  GROUP BY posted, tx_id
),
reports AS (
  SELECT posted, strftime(line.tx_date, '%Y-%m') AS timebucket, line.label AS category,
         sum(line.amount) AS amount, count(*) AS transactions
  FROM versions
  WHERE line.label IN ('Groceries', 'Takeaway/Fastfood', 'Cafe', 'Fuel', 'Health/Pharmacy')
  GROUP BY ALL
),
filled AS (
  SELECT m.posted, g.timebucket, g.category, r.amount, coalesce(r.transactions, 0) AS transactions
  FROM months m CROSS JOIN (SELECT DISTINCT timebucket, category FROM reports) g
  LEFT JOIN reports r ON r.posted = m.posted AND r.category = g.category
                     AND r.timebucket IS NOT DISTINCT FROM g.timebucket
),
compared AS (
  SELECT *, lag(amount) OVER w AS amount_before, coalesce(lag(transactions) OVER w, 0) AS transactions_before
  FROM filled WINDOW w AS (PARTITION BY timebucket, category ORDER BY posted)
)
SELECT timebucket, category, strftime(posted, '%Y-%m') AS as_of, CAST(amount AS DECIMAL(28, 2)) AS amount, transactions
FROM compared
WHERE amount IS DISTINCT FROM amount_before OR transactions <> transactions_before
