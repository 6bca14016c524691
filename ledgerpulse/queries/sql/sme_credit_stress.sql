-- uses: judged_events, customer_state, loan_state
SELECT *
FROM (
    SELECT kind, seq, customer_id, unnest(['P-02-PHASE1', 'P-02-PHASE2']) AS pattern,
           usage_pct, days_past_due, delay_days
    FROM judged_events
    JOIN customer_state USING (kind, seq, customer_id)
    JOIN loan_state USING (kind, seq, customer_id)
    WHERE segment = 'pmi' AND usage_pct >= 70
)
WHERE if(pattern = 'P-02-PHASE1', days_past_due < 1, days_past_due >= 1 OR delay_days > 10)
