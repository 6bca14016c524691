-- uses: checked_records
SELECT key_text AS customer_id, seq, coalesce((image ->> 'computedAt')::BIGINT, 0) AS computed_at,
       coalesce(image ->> 'isColdStart', '0') NOT IN ('0', 'false') AS is_cold_start,
       coalesce((image ->> 'w30SumAmt')::DOUBLE, 0) AS w30_sum_amt,
       coalesce((image ->> 'w90AvgAmt')::DOUBLE, 0) AS w90_avg_amt,
       coalesce((image ->> 'w90MinAmt')::DOUBLE, 0) AS w90_min_amt,
       coalesce((image ->> 'estimatedMonthlyIncome')::DOUBLE, 0) AS estimated_monthly_income,
       coalesce(len(json_keys(image, '$.counterparts')), 0)::INT AS counterpart_count
FROM checked_records
WHERE topic = 'baselines' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY record_ts DESC, seq DESC) = 1
