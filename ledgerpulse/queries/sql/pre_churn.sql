-- uses: judged_events, feature_usage, push_ignore_streak, session_duration_delta
SELECT kind, seq, customer_id, 'P-03-PHASE1' AS pattern,
       narrowing::INT + (streak >= 3)::INT + (session_delta_pct <= -30)::INT AS signals
FROM judged_events
JOIN feature_usage USING (kind, seq, customer_id)
JOIN push_ignore_streak USING (kind, seq, customer_id)
JOIN session_duration_delta USING (kind, seq, customer_id)
WHERE signals >= 2
