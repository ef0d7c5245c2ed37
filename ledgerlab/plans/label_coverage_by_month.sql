WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
)
SELECT strftime(tx_date, '%Y-%m') AS timebucket, count(*) AS lines,
       count(*) FILTER (WHERE rule_based_label IS NOT NULL AND rule_based_label <> 'Other') AS labelled,
       count(*) FILTER (WHERE rule_based_label = 'Other') AS other,
       count(*) FILTER (WHERE rule_based_label IS NULL) AS unlabelled_null,
       (count(*) FILTER (WHERE rule_based_label IS NOT NULL AND rule_based_label <> 'Other')) / CAST(count(*) AS DOUBLE)
           AS labelled_share
FROM cur
GROUP BY 1
