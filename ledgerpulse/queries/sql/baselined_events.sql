-- Events with the figures of the adopted baseline.
-- uses: adoptions
SELECT e.*, coalesce(b.computed_at, 0) AS computed_at,
       coalesce(b.is_cold_start, 0) != 0 AS is_cold_start,
       coalesce(b.w30_sum_amt, 0) AS w30_sum_amt, coalesce(b.w30_avg_amt, 0) AS w30_avg_amt,
       coalesce(b.w90_avg_amt, 0) AS w90_avg_amt, coalesce(b.w90_min_amt, 0) AS w90_min_amt,
       coalesce(b.estimated_monthly_income, 0) AS estimated_monthly_income,
       coalesce(b.channel_counts_30d['wire'], 0)::BIGINT + coalesce(b.channel_counts_30d['instant'], 0)
           AS baseline_wires
FROM adoptions e LEFT JOIN customer_baselines b ON b.seq = e.adopted_seq
