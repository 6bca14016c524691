-- uses: baselined_events
SELECT kind, seq, customer_id,
       count(magnitude) OVER week AS w7_count,
       coalesce(sum(magnitude) OVER week, 0)::DECIMAL(28, 2) AS w7_sum,
       coalesce(sum(magnitude::DOUBLE ** 2) OVER week, 0) AS w7_sum_squared,
       coalesce(max(magnitude) OVER week, 0) AS w7_max,
       coalesce(avg(magnitude) OVER week, 0) AS w7_avg,
       if(min(magnitude) OVER week < w7_max, stddev_pop(magnitude) OVER week, 0) AS w7_std_dev,
       count(*) FILTER (w90_avg_amt > 0 AND magnitude::DOUBLE > 2 * w90_avg_amt) OVER week
           AS w7_large_count
FROM baselined_events
WINDOW week AS (PARTITION BY customer_id, week_epoch ORDER BY position)
