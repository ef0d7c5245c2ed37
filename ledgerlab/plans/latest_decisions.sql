WITH decisions AS (SELECT DISTINCT tx_id, seq, label, reviewer_id, decided_at FROM label_decisions)
SELECT tx_id, d.seq, d.label, d.reviewer_id, d.decided_at, decisions, d.label IS NULL AS accepts_suggestion
FROM (
    SELECT tx_id, arg_max(struct_pack(seq := seq, label := label, reviewer_id := reviewer_id, decided_at := decided_at),
                          seq) AS d,
           count(*) AS decisions
    FROM decisions
    GROUP BY tx_id
)
