-- uses: spending_events
SELECT seq, customer_id, cat_amount / estimated_monthly_income * 100 AS share_pct,
       'I-12:' || merchant_category || ':' || floor(share_pct + 0.5)::BIGINT || 'pct' AS pattern
FROM spending_events WHERE estimated_monthly_income > 0 AND share_pct >= 30
