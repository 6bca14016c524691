SELECT customer_id, seq, coalesce(computed_at, 0) AS computed_at,
       coalesce(is_cold_start, 0) != 0 AS is_cold_start, coalesce(w30_sum_amt, 0) AS w30_sum_amt,
       coalesce(w90_avg_amt, 0) AS w90_avg_amt,
       coalesce(estimated_monthly_income, 0) AS estimated_monthly_income
FROM customer_baselines
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_ts DESC, seq DESC) = 1
