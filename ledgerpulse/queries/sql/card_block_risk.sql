-- uses: judged_events, active_credit_cards, weekly_spend_stats
SELECT seq, customer_id, card_id, plafond_available::DOUBLE / (w7_sum::DOUBLE / 7) AS days_left,
       'I-17:' || card_id || ':' || floor(days_left + 0.5)::BIGINT || 'd' AS pattern
FROM judged_events
JOIN weekly_spend_stats USING (kind, seq, customer_id)
JOIN active_credit_cards USING (seq, customer_id)
WHERE kind = 'TRANSACTION' AND w7_sum > 0 AND days_left <= 4
