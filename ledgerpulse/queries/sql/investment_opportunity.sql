-- uses: judged_events, crm_state, customer_state, intent_screen_views, balance_delta
SELECT kind, seq, customer_id, 'P-04' AS pattern, investment_views, balance_delta_pct
FROM judged_events
JOIN crm_state USING (kind, seq, customer_id)
JOIN customer_state USING (kind, seq, customer_id)
JOIN intent_screen_views USING (kind, seq, customer_id)
JOIN balance_delta USING (kind, seq, customer_id)
WHERE NOT has_investments AND active_pattern IN ('ordinary', 'investment_opportunity')
  AND investment_views >= 2 AND balance_delta_pct >= 40
