-- Transactions in a spending category, with that category's totals.
-- uses: judged_events, category_spend
SELECT c.*, e.estimated_monthly_income
FROM category_spend c JOIN judged_events e ON e.kind = 'TRANSACTION' AND e.seq = c.seq
WHERE c.merchant_category NOT IN ('internal_transfer', 'salary_income', 'b2b_transfer', 'investment')
