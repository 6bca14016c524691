-- uses: placed_events
SELECT e.kind, e.seq, e.customer_id, c.seq AS crm_seq,
       c.has_mortgage IS TRUE AS has_mortgage, c.has_investments IS TRUE AS has_investments,
       c.seq IS NULL OR c.push_opt_in IS TRUE AS push_opt_in,
       c.relationship_mgr IS NOT NULL AS has_manager,
       coalesce(c.avg_session_duration_30d, 0) AS avg_session_s
FROM placed_events e
ASOF LEFT JOIN (
    SELECT c.*, t.position FROM crm_changes c JOIN customer_timeline t ON t.kind = 'CRM' AND t.seq = c.seq
) c ON e.customer_id = c.customer_id AND e.position > c.position
