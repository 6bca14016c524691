-- uses: placed_events
SELECT e.kind, e.seq, e.customer_id, l.seq AS loan_seq,
       coalesce(l.credit_line_usage_pct, 0)::DOUBLE AS usage_pct,
       coalesce(l.days_past_due, 0) AS days_past_due,
       coalesce(l.avg_payment_delay_days, 0) AS delay_days
FROM placed_events e
ASOF LEFT JOIN (
    SELECT l.*, t.position FROM loan_changes l JOIN customer_timeline t ON t.kind = 'LOAN' AND t.seq = l.seq
) l ON e.customer_id = l.customer_id AND e.position > l.position
