WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
)
SELECT rule_based_label AS label, count(*) AS lines,
       count(*) / CAST((SELECT count(*) FROM cur) AS DOUBLE) AS share,
       CASE WHEN rule_based_label IS NULL THEN 'none'
            WHEN rule_based_label = 'Other' THEN 'unlabelled'
            ELSE 'labelled' END AS in_pool
FROM cur
GROUP BY rule_based_label
