-- uses: counterpart_events
SELECT seq, customer_id, 'I-14:' || counterpart AS pattern, amount, avg_amount_12m
FROM counterpart_events
WHERE amount < 0 AND is_subscription AND payment_count_12m >= 3 AND usual > 0 AND paid > usual * 1.15
