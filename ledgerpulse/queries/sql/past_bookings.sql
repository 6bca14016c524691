-- Transactions before the reporting date, with how long before it they were booked.
SELECT *, epoch_ms(TIMESTAMPTZ '2025-07-01 00:00:00+00') AS as_of_ms,
       floor(epoch_us(transaction_date) / 1000)::BIGINT AS booked_ms,
       (as_of_ms - booked_ms) / 86400000 AS days_ago
FROM bank_transactions
WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND days_ago > 0
