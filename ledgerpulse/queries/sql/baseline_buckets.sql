-- uses: past_bookings
SELECT customer_id, series, list(flow ORDER BY bucket) AS sums,
       if(min(flow) = max(flow), 0, regr_slope(flow, bucket)) AS slope
FROM (
    SELECT customer_id, series, bucket,
           sum(if(ceil(days_ago / days) = buckets - bucket, amount, 0))::DECIMAL(28, 2) AS flow
    FROM (
        SELECT *, unnest(range(buckets)) AS bucket
        FROM (SELECT *, unnest(['w30_weekly', 'w90_monthly', 'w180_monthly']) AS series,
                     unnest([4, 3, 6]) AS buckets, unnest([7, 30, 30]) AS days
              FROM past_bookings)
    )
    GROUP BY customer_id, series, bucket
)
GROUP BY customer_id, series
