-- uses: baselined_events
SELECT kind, seq, customer_id, looked_up_seq, adopted_now, adopted_seq, counterparts_seq, computed_at,
       is_cold_start, w90_avg_amt, estimated_monthly_income
FROM baselined_events
