WITH bookings AS (
    SELECT seq, customer_id, amount, make_timestamp(epoch_us(transaction_date)) AS booked,
           date_trunc('month', booked)::DATE AS as_of
    FROM bank_transactions
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
), monthly AS (
    SELECT m.customer_id, m.as_of, min(b.booked) AS first_booked,
           min(b.amount) FILTER (b.booked >= m.as_of - INTERVAL 90 DAY) AS w90_min_amt
    FROM (SELECT DISTINCT customer_id, as_of FROM bookings) m
    JOIN bookings b ON b.customer_id = m.customer_id AND b.booked < m.as_of
    GROUP BY m.customer_id, m.as_of
)
SELECT seq, customer_id, as_of, amount, w90_min_amt
FROM bookings JOIN monthly USING (customer_id, as_of)
WHERE amount < 0 AND w90_min_amt != 0 AND -amount::DOUBLE > abs(w90_min_amt)::DOUBLE * 1.5
  AND first_booked <= as_of - INTERVAL 30 DAY
