-- uses: scoring_features
SELECT kind, seq, customer_id,
       CASE WHEN length(description) > 1000 THEN 'UNKNOWN' WHEN amount = 0 THEN 'TIMEOUT'
            WHEN amount < 0 THEN 'OUTFLOW' WHEN amount > 0 THEN 'INFLOW' ELSE 'BROWSE' END AS intent_class,
       intent_class NOT IN ('UNKNOWN', 'TIMEOUT') AS scored,
       if(scored, least(len(detected_patterns) / 10, 1), 0) AS risk_score,
       (scored AND current_balance > estimated_monthly_income)::DOUBLE AS opportunity_score
FROM scoring_features
