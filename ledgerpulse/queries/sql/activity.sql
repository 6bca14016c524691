-- Transactions and app events with all their columns.
SELECT 'TRANSACTION' AS kind, transaction_id AS event_id, abs(coalesce(amount, 0)) AS magnitude,
       coalesce(floor(epoch_us(transaction_date) / 1000), 0)::BIGINT AS ts_ms, *
FROM bank_transactions WHERE customer_id IS NOT NULL
UNION ALL BY NAME
SELECT 'APP' AS kind, coalesce(floor(epoch_us(event_timestamp) / 1000), 0)::BIGINT AS ts_ms, *
FROM app_events WHERE customer_id IS NOT NULL
