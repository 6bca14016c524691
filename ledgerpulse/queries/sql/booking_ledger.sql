SELECT arg_max(seq, n) FILTER (is_version) AS seq, customer_id, transaction_id,
       arg_max_null(amount, n) FILTER (is_version) AS amount,
       arg_max_null(merchant_category, n) FILTER (is_version) AS merchant_category,
       arg_max_null(transaction_date, n) FILTER (is_version) AS transaction_date,
       min(record_ts) AS first_seen_at,
       count(*) FILTER (is_version) AS version_count,
       count(*) AS delivery_count,
       (coalesce(sum(amount), 0) - coalesce(arg_max_null(amount, n) FILTER (is_version), 0))
           ::DECIMAL(28, 2) AS overcounted
FROM (
    SELECT *, row_number() OVER (ORDER BY record_ts, seq) AS n,
           CASE WHEN transaction_id IS NULL THEN seq END AS own_booking,
           transaction_id IS NULL OR 1 = row_number() OVER (
               PARTITION BY transaction_id, account_id, customer_id, amount, currency,
                            merchant_category, channel, counterpart, description, card_id,
                            transaction_date, value_date, is_recurring, pattern_phase
               ORDER BY record_ts, seq) AS is_version
    FROM bank_transactions
    WHERE customer_id IS NOT NULL
)
GROUP BY customer_id, transaction_id, own_booking
