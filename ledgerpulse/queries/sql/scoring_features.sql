-- uses: detect_patterns
SELECT kind, seq, customer_id, coalesce(event_id, customer_id || '-' || ts_ms) AS transaction_id,
       amount::DOUBLE AS amount, description, merchant_category AS category_code,
       patterns AS detected_patterns, balance::DOUBLE AS current_balance, estimated_monthly_income,
       has_investments, has_mortgage, coalesce(segment, 'retail') AS segment
FROM baselined_events
JOIN detect_patterns USING (kind, seq, customer_id)
JOIN running_balance USING (kind, seq, customer_id)
JOIN crm_state USING (kind, seq, customer_id)
JOIN customer_state USING (kind, seq, customer_id)
