-- uses: spending_events
SELECT seq, customer_id, 'I-09:' || merchant_category AS pattern, cat_amount, cat_avg90
FROM spending_events WHERE cat_count >= 3 AND cat_avg90 > 0 AND cat_amount > cat_avg90 * 1.15
