-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'record_id' AS record_id,
       image ->> 'data_type' AS data_type,
       image ->> 'metric_name' AS metric_name,
       try_cast(image ->> 'value' AS DECIMAL(18, 6)) AS value,
       try_cast(image ->> 'previous_value' AS DECIMAL(18, 6)) AS previous_value,
       try_cast(image ->> 'recorded_at' AS BIGINT) AS recorded_ms,
       image ->> 'source' AS source
FROM checked_records
WHERE topic = 'market_data' AND reason IS NULL
