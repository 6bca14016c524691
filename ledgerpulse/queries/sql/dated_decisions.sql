-- uses: next_best_action
SELECT kind, seq, customer_id, event_id, ts_ms, balance, patterns, intent_class, risk_score,
       opportunity_score, urgency, next_action, make_timestamp(epoch_us(record_ts))::DATE AS arrival_date
FROM activity
JOIN running_balance USING (kind, seq, customer_id)
JOIN detect_patterns USING (kind, seq, customer_id)
JOIN stand_in_scores USING (kind, seq, customer_id)
JOIN next_best_action USING (kind, seq, customer_id)
