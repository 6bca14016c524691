-- uses: counterpart_events
SELECT seq, customer_id, 'I-01:' || counterpart AS pattern, amount, avg_amount_12m
FROM counterpart_events
WHERE payment_count_12m >= 6 AND amount < 0 AND direction = 'OUTBOUND' AND usual > 0
  AND paid > usual * 1.2
