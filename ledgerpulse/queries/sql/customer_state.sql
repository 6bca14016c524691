-- uses: placed_events
WITH writers AS (
    SELECT t.*, w.segment, w.clv_score, w.active_pattern
    FROM (SELECT 'CUSTOMER' AS kind, * FROM customer_changes WHERE is_active
          UNION ALL BY NAME SELECT 'CRM' AS kind, * FROM crm_changes) w
    JOIN customer_timeline t USING (kind, seq)
)
SELECT e.kind, e.seq, e.customer_id, if(w.seq IS NULL, 'retail', w.segment) AS segment,
       coalesce(w.clv_score, 0)::DOUBLE AS clv_score,
       coalesce(m.active_pattern, 'ordinary') AS active_pattern
FROM placed_events e
ASOF LEFT JOIN writers w ON e.customer_id = w.customer_id AND e.position > w.position
ASOF LEFT JOIN (SELECT * FROM writers WHERE kind = 'CUSTOMER') m
    ON e.customer_id = m.customer_id AND e.position > m.position
