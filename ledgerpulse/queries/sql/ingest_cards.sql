-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'card_id' AS card_id,
       image ->> 'customer_id' AS customer_id,
       image ->> 'account_id' AS account_id,
       image ->> 'card_type' AS card_type,
       image ->> 'card_number' AS card_token,
       try_cast(image ->> 'plafond_limit' AS DECIMAL(18, 2)) AS plafond_limit,
       try_cast(image ->> 'plafond_used' AS DECIMAL(18, 2)) AS plafond_used,
       try_cast(image ->> 'billing_cycle_day' AS SMALLINT) AS billing_cycle_day,
       image ->> 'status' AS status,
       DATE '1970-01-01' + try_cast(image ->> 'issued_date' AS INT) AS issued_date,
       DATE '1970-01-01' + try_cast(image ->> 'expiry_date' AS INT) AS expiry_date,
       time_ms AS updated_ms
FROM checked_records
WHERE topic = 'cards' AND reason IS NULL
