WITH cur AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
),
dated AS (SELECT strftime(tx_date, '%Y-%m') AS timebucket, rule_based_label AS label FROM cur WHERE tx_date IS NOT NULL),
labels AS (SELECT label, count(*) / CAST((SELECT count(*) FROM dated) AS DOUBLE) AS p_all FROM dated GROUP BY label),
months AS (SELECT timebucket, count(*) AS lines FROM dated GROUP BY timebucket),
cells AS (SELECT timebucket, label, count(*) AS n FROM dated GROUP BY timebucket, label),
grid AS (
    SELECT m.timebucket, m.lines, l.label, l.p_all, coalesce(c.n, 0) / CAST(m.lines AS DOUBLE) AS p_m
    FROM months m CROSS JOIN labels l
    LEFT JOIN cells c ON c.timebucket = m.timebucket AND c.label IS NOT DISTINCT FROM l.label
)
SELECT timebucket, lines, 0.5 * sum(abs(p_m - p_all)) AS tv_distance,
       coalesce(sum(p_m) FILTER (WHERE label = 'Other'), 0.0) AS other_share
FROM grid
GROUP BY timebucket, lines
