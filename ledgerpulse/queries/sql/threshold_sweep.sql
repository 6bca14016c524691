-- uses: counterpart_events, spending_events
SELECT t.code, t.excess_pct, count(customer_id) AS alert_count,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, unnest([10, 15, 20, 50, 100]) AS excess_pct
      FROM (SELECT unnest(['I-01', 'I-07', 'I-14', 'I-18']) AS code)) t
LEFT JOIN (
    SELECT 'I-01' AS code, customer_id, paid, usual FROM counterpart_events
    WHERE amount < 0 AND direction = 'OUTBOUND' AND payment_count_12m >= 6
    UNION ALL SELECT 'I-07', customer_id, cat_amount, cat_avg90 FROM spending_events WHERE cat_count >= 3
    UNION ALL SELECT 'I-14', customer_id, paid, usual FROM counterpart_events
    WHERE amount < 0 AND is_subscription AND payment_count_12m >= 3
    UNION ALL SELECT 'I-18', customer_id, -amount::DOUBLE, abs(w90_min_amt) FROM judged_events
    WHERE amount < 0
) c ON c.code = t.code AND usual > 0 AND paid > usual * (1 + t.excess_pct / 100)
GROUP BY t.code, t.excess_pct
