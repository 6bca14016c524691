-- uses: checked_records
SELECT seq, record_ts,
       image ->> 'event_id' AS event_id,
       image ->> 'customer_id' AS customer_id,
       image ->> 'event_type' AS event_type,
       image ->> 'screen_name' AS screen_name,
       image ->> 'session_id' AS session_id,
       try_cast(image ->> 'session_duration_s' AS INT) AS session_duration_s,
       time_ms AS event_ms,
       image ->> 'device_type' AS device_type,
       try_cast(image ->> 'is_push_opened' AS BOOLEAN) AS is_push_opened,
       image ->> 'feature_category' AS feature_category,
       try_cast(image ->> 'screens_visited_n' AS SMALLINT) AS screens_visited_n,
       try_cast(image ->> 'is_return_visit' AS BOOLEAN) AS is_return_visit
FROM checked_records
WHERE topic = 'app_events' AND reason IS NULL
