WITH decisions AS (SELECT DISTINCT tx_id, seq, label, reviewer_id, decided_at FROM label_decisions)
SELECT tx_id, list_sort(list_distinct(list(label))) AS labels, count(*) AS decisions,
       (SELECT d2.label FROM decisions d2 WHERE d2.tx_id = d.tx_id ORDER BY d2.seq DESC LIMIT 1) AS final_label,
       count(DISTINCT reviewer_id) AS reviewers
FROM decisions d
GROUP BY tx_id
HAVING count(DISTINCT label) >= 2
