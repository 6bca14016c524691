-- uses: placed_events, card_state
SELECT e.seq, e.customer_id, c.card_id, c.plafond_limit, c.plafond_used, c.plafond_available
FROM placed_events e
JOIN (
    SELECT s.*, t.position AS since,
           lead(t.position) OVER (PARTITION BY s.customer_id, card_id ORDER BY t.position) AS until
    FROM card_state s JOIN customer_timeline t ON t.kind = 'CARD' AND t.seq = s.seq
) c ON c.customer_id = e.customer_id AND e.position > since AND coalesce(e.position < until, true)
WHERE e.kind = 'TRANSACTION' AND card_type = 'credit' AND status = 'active' AND plafond_limit > 0
