-- uses: placed_events
SELECT kind, seq, customer_id,
       count(DISTINCT counterpart) OVER (PARTITION BY customer_id, week_epoch ORDER BY position)
           AS distinct_counterparts_7d,
       count(counterpart) OVER (PARTITION BY customer_id, week_epoch, counterpart ORDER BY position) = 1
           AS is_new
FROM placed_events
