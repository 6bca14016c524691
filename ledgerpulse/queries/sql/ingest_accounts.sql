-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'account_id' AS account_id,
       image ->> 'customer_id' AS customer_id,
       image ->> 'account_type' AS account_type,
       image ->> 'iban' AS iban_token,
       coalesce(image ->> 'currency', 'EUR') AS currency,
       try_cast(image ->> 'current_balance' AS DECIMAL(18, 2)) AS current_balance,
       DATE '1970-01-01' + try_cast(image ->> 'opened_date' AS INT) AS opened_date,
       image ->> 'status' AS status,
       try_cast(image ->> 'overdraft_limit' AS DECIMAL(18, 2)) AS overdraft_limit,
       try_cast(image ->> 'updated_at' AS BIGINT) AS updated_ms
FROM checked_records
WHERE topic = 'accounts' AND reason IS NULL
