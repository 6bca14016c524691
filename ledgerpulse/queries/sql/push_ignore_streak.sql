-- uses: placed_events
SELECT e.kind, e.seq, e.customer_id, coalesce(w.streak, 0)::INT AS streak
FROM placed_events e
ASOF LEFT JOIN (
    SELECT customer_id, position, 0 AS streak FROM placed_events WHERE is_push_opened
    UNION ALL
    SELECT c.customer_id, t.position, c.push_ignore_streak
    FROM crm_changes c JOIN customer_timeline t ON t.kind = 'CRM' AND t.seq = c.seq
) w ON e.customer_id = w.customer_id AND e.position >= w.position
