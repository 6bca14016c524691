-- uses: judged_events, active_credit_cards
SELECT seq, customer_id, 'I-16:' || card_id AS pattern, card_id,
       plafond_used::DOUBLE / plafond_limit::DOUBLE * 100 AS usage_pct
FROM judged_events JOIN active_credit_cards USING (seq, customer_id)
WHERE kind = 'TRANSACTION' AND usage_pct >= 80
