-- uses: judged_events
SELECT seq, customer_id, 'I-18' AS pattern, amount, w90_min_amt
FROM judged_events
WHERE amount < 0 AND w90_min_amt != 0 AND -amount::DOUBLE > abs(w90_min_amt) * 1.5
