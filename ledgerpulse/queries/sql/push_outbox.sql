-- uses: next_best_action, crm_state
WITH RECURSIVE candidates AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, code ORDER BY record_ts, kind, seq) AS n
    FROM (
        SELECT DISTINCT kind, seq, code, customer_id, record_ts, push_opt_in
        FROM fired_patterns
        JOIN next_best_action USING (kind, seq, customer_id)
        JOIN crm_state USING (kind, seq, customer_id)
        JOIN activity USING (kind, seq, customer_id)
        WHERE next_action = 'SEND_PUSH_CLIENT' AND action = 'SEND_PUSH_CLIENT'
    )
), sent AS (
    SELECT customer_id, code, min(n) AS n, min(record_ts) AS sent_at
    FROM candidates WHERE push_opt_in GROUP BY customer_id, code
    UNION ALL
    SELECT customer_id, code, min(c.n), min(c.record_ts)
    FROM sent s JOIN candidates c USING (customer_id, code)
    WHERE push_opt_in AND epoch_us(c.record_ts) - epoch_us(s.sent_at) >= 604800000000
    GROUP BY customer_id, code
)
SELECT kind, seq, c.code, c.customer_id, record_ts,
       CASE WHEN NOT push_opt_in THEN 'opted_out' WHEN c.n = s.n THEN 'sent' ELSE 'suppressed' END
           AS status,
       sent_at AS last_sent_at
FROM candidates c
ASOF LEFT JOIN sent s ON c.customer_id = s.customer_id AND c.code = s.code AND c.n >= s.n
