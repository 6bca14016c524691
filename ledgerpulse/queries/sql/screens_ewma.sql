-- uses: placed_events
SELECT kind, seq, customer_id,
       coalesce(list_reduce(screens, lambda mean, n: if(mean = 0, n, 0.9 * mean + 0.1 * n)), 0)
           AS screens_avg
FROM (
    SELECT *, list(coalesce(screens_visited_n, 1)::DOUBLE) FILTER (kind = 'APP')
                  OVER (PARTITION BY customer_id, week_epoch ORDER BY position) AS screens
    FROM placed_events
)
