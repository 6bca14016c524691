-- uses: weekly_spend_stats, weekly_counterparts, balance_delta, wire_origin, feature_usage
-- uses: session_duration_delta, screens_ewma, push_ignore_streak, intent_screen_views
-- uses: customer_state, loan_state, recent_significant_events
SELECT kind, seq, customer_id, ts_ms, week_epoch, adopted_seq, is_cold_start, estimated_monthly_income,
       w7_sum, w7_count, distinct_counterparts_7d, balance, balance_delta_pct, wire_count,
       from_app_share, narrowing, session_delta_pct, screens_avg, streak, mortgage_views,
       investment_views, has_mortgage, has_investments, push_opt_in, segment, active_pattern,
       usage_pct, days_past_due, delay_days,
       (SELECT count(DISTINCT c.card_id) FROM card_changes c
        WHERE c.customer_id = e.customer_id AND c.record_ts <= e.record_ts)::INT AS card_count,
       coalesce((SELECT cardinality(b.counterparts) FROM customer_baselines b
                 WHERE b.seq = e.counterparts_seq), 0)::INT AS counterpart_count,
       len(recent)::INT AS recent_count
FROM baselined_events e
JOIN weekly_spend_stats USING (kind, seq, customer_id)
JOIN weekly_counterparts USING (kind, seq, customer_id)
JOIN balance_delta USING (kind, seq, customer_id)
JOIN wire_origin USING (kind, seq, customer_id)
JOIN feature_usage USING (kind, seq, customer_id)
JOIN session_duration_delta USING (kind, seq, customer_id)
JOIN screens_ewma USING (kind, seq, customer_id)
JOIN push_ignore_streak USING (kind, seq, customer_id)
JOIN intent_screen_views USING (kind, seq, customer_id)
JOIN crm_state USING (kind, seq, customer_id)
JOIN customer_state USING (kind, seq, customer_id)
JOIN loan_state USING (kind, seq, customer_id)
JOIN recent_significant_events USING (kind, seq, customer_id)
