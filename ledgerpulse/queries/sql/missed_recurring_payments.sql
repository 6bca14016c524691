-- uses: counterpart_history
SELECT customer_id, counterpart, direction, avg_amount, last_ms, expected_next_ms,
       ((as_of_ms - expected_next_ms) // 86400000)::INT AS days_overdue
FROM counterpart_history
WHERE is_recurring AND as_of_ms > expected_next_ms + 1.5 * gap_deviation
