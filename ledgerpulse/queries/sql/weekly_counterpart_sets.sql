-- uses: placed_events
SELECT customer_id, week_epoch, counterpart,
       arg_min(seq, position) AS first_seq, min(record_ts) AS first_seen_at
FROM placed_events
WHERE counterpart IS NOT NULL
GROUP BY ALL
