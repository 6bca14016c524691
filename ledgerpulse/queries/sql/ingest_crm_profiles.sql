-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'profile_id' AS profile_id,
       image ->> 'customer_id' AS customer_id,
       image ->> 'segment' AS segment,
       image ->> 'products_held' AS products_held,
       try_cast(image ->> 'has_mortgage' AS BOOLEAN) AS has_mortgage,
       try_cast(image ->> 'has_investments' AS BOOLEAN) AS has_investments,
       try_cast(image ->> 'clv_score' AS DECIMAL(18, 6)) AS clv_score,
       try_cast(image ->> 'churn_risk_score' AS DECIMAL(18, 6)) AS churn_risk_score,
       image ->> 'relationship_mgr' AS relationship_mgr,
       DATE '1970-01-01' + try_cast(image ->> 'last_contact_date' AS INT) AS last_contact_date,
       image ->> 'preferred_channel' AS preferred_channel,
       try_cast(image ->> 'push_opt_in' AS BOOLEAN) AS push_opt_in,
       try_cast(image ->> 'avg_session_duration_30d' AS INT) AS avg_session_duration_30d,
       try_cast(image ->> 'push_ignore_streak' AS SMALLINT) AS push_ignore_streak,
       try_cast(image ->> 'days_since_last_contact' AS INT) AS days_since_last_contact,
       try_cast(image ->> 'product_usage_score' AS DECIMAL(18, 6)) AS product_usage_score,
       time_ms AS updated_ms
FROM checked_records
WHERE topic = 'crm_profiles' AND reason IS NULL
