SELECT seq, topic, partition_no, msg_key, record_ts, payload
FROM feed_records
WHERE topic IN ('market_data', 'accounts', 'crm_profiles', 'loans', 'cards', 'customers', 'baselines')
   OR (topic IN ('transactions', 'app_events') AND record_ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
