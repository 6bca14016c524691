-- uses: placed_events
SELECT e.kind, e.seq, e.customer_id, b.seq AS looked_up_seq, b.computed_at, b.is_cold_start,
       b.w90_avg_amt, b.estimated_monthly_income
FROM placed_events e
ASOF LEFT JOIN (
    SELECT b.customer_id, b.seq, t.position, coalesce(computed_at, 0) AS computed_at,
           coalesce(is_cold_start, 0) != 0 AS is_cold_start, coalesce(w90_avg_amt, 0) AS w90_avg_amt,
           coalesce(estimated_monthly_income, 0) AS estimated_monthly_income
    FROM customer_baselines b JOIN customer_timeline t ON t.kind = 'BASELINE' AND t.seq = b.seq
) b ON e.customer_id = b.customer_id AND e.position > b.position
