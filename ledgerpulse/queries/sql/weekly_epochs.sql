-- uses: placed_events
SELECT kind, seq, customer_id, week_epoch,
       make_timestamp(anchor_us + (week_epoch + 1) * 604800000000) AS next_reset
FROM placed_events
