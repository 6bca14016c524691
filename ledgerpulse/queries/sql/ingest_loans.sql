-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'loan_id' AS loan_id,
       image ->> 'customer_id' AS customer_id,
       image ->> 'loan_type' AS loan_type,
       try_cast(image ->> 'principal_amount' AS DECIMAL(18, 2)) AS principal_amount,
       try_cast(image ->> 'outstanding_balance' AS DECIMAL(18, 2)) AS outstanding_balance,
       try_cast(image ->> 'interest_rate' AS DECIMAL(18, 6)) AS interest_rate,
       DATE '1970-01-01' + try_cast(image ->> 'start_date' AS INT) AS start_date,
       DATE '1970-01-01' + try_cast(image ->> 'maturity_date' AS INT) AS maturity_date,
       DATE '1970-01-01' + try_cast(image ->> 'next_due_date' AS INT) AS next_due_date,
       try_cast(image ->> 'days_past_due' AS INT) AS days_past_due,
       try_cast(image ->> 'credit_line_usage_pct' AS DECIMAL(18, 6)) AS credit_line_usage_pct,
       try_cast(image ->> 'avg_payment_delay_days' AS INT) AS avg_payment_delay_days,
       image ->> 'status' AS status,
       image ->> 'collateral_type' AS collateral_type,
       try_cast(image ->> 'updated_at' AS BIGINT) AS updated_ms
FROM checked_records
WHERE topic = 'loans' AND reason IS NULL
