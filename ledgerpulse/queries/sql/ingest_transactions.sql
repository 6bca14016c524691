-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'transaction_id' AS transaction_id,
       image ->> 'account_id' AS account_id,
       image ->> 'customer_id' AS customer_id,
       try_cast(image ->> 'amount' AS DECIMAL(18, 2)) AS amount,
       coalesce(image ->> 'currency', 'EUR') AS currency,
       image ->> 'merchant_category' AS merchant_category,
       image ->> 'channel' AS channel,
       image ->> 'counterpart' AS counterpart_token,
       image ->> 'description' AS description,
       image ->> 'card_id' AS card_id,
       time_ms AS transaction_ms,
       DATE '1970-01-01' + try_cast(image ->> 'value_date' AS INT) AS value_date,
       try_cast(image ->> 'is_recurring' AS BOOLEAN) AS is_recurring,
       image ->> 'pattern_phase' AS pattern_phase
FROM checked_records
WHERE topic = 'transactions' AND reason IS NULL
