-- uses: past_bookings
SELECT customer_id, window_days, count(value) AS txn_count,
       coalesce(sum(value), 0)::DECIMAL(28, 2) AS sum_amt, coalesce(avg(value), 0) AS avg_amt,
       coalesce(max(value), 0) AS max_amt, coalesce(min(value), 0) AS min_amt,
       if(max_amt > min_amt, stddev_pop(value), 0) AS std_dev
FROM (SELECT *, if(days_ago <= window_days, amount, NULL) AS value
      FROM (SELECT *, unnest([30, 90, 180, 365]) AS window_days FROM past_bookings))
GROUP BY customer_id, window_days
