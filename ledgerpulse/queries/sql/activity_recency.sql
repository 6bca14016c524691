-- uses: baselined_events, master_changes
SELECT customer_id,
       coalesce(arg_max(ts_ms, position), 0) AS last_event_ms,
       coalesce(arg_max(ts_ms, position) FILTER (kind = 'APP'), 0) AS last_app_ms,
       coalesce(arg_max(computed_at, position), 0) AS last_baseline_ms,
       max(record_ts) FILTER (counts AND kind != 'CARD') AS last_change_ts
FROM (SELECT *, true AS counts FROM baselined_events UNION ALL BY NAME SELECT * FROM master_changes)
GROUP BY customer_id
