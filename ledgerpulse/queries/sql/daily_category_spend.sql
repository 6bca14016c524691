SELECT customer_id, make_timestamp(epoch_us(transaction_date))::DATE AS spend_date, merchant_category,
       sum(-amount)::DECIMAL(28, 2) AS outflow, count(*) AS txn_count
FROM bank_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount < 0 AND merchant_category != ''
GROUP BY ALL
