-- uses: activity
SELECT kind, seq, customer_id, ts_ms,
       max(ts_ms) OVER (PARTITION BY kind ORDER BY record_ts, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ms,
       if(high_ms > ts_ms, high_ms - ts_ms, 0) AS late_ms,
       late_ms > 0 AS is_late
FROM activity
