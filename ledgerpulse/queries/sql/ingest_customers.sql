-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'customer_id' AS customer_id,
       image ->> 'segment' AS segment,
       image ->> 'pattern_type' AS pattern_type,
       DATE '1970-01-01' + try_cast(image ->> 'pattern_trigger_date' AS INT) AS pattern_trigger_date,
       image ->> 'active_pattern' AS active_pattern,
       image ->> 'risk_class' AS risk_class,
       try_cast(image ->> 'clv_score' AS DECIMAL(18, 6)) AS clv_score,
       image ->> 'relationship_mgr' AS relationship_mgr,
       DATE '1970-01-01' + try_cast(image ->> 'onboarding_date' AS INT) AS onboarding_date,
       try_cast(image ->> 'is_active' AS BOOLEAN) AS is_active,
       try_cast(image ->> 'created_at' AS BIGINT) AS created_ms
FROM checked_records
WHERE topic = 'customers' AND reason IS NULL
