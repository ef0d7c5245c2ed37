WITH decisions AS (SELECT DISTINCT tx_id, seq, label, reviewer_id, decided_at FROM label_decisions)
SELECT reviewer_id, CAST(decided_at AS DATE) AS day, count(*) AS decisions,
       count(*) FILTER (WHERE label IS NULL) AS accepts, count(DISTINCT tx_id) AS distinct_tx,
       (count(*) FILTER (WHERE label IS NULL)) / CAST(count(*) AS DOUBLE) AS accept_share
FROM decisions
GROUP BY 1, 2
