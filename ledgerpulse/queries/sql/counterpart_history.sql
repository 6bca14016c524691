-- uses: past_bookings, named_counterparts
WITH payments AS (
    SELECT *,
           booked_ms - lag(booked_ms) OVER (PARTITION BY customer_id, counterpart ORDER BY booked_ms) AS gap,
           count(*) OVER (PARTITION BY customer_id, counterpart, merchant_category) AS category_uses
    FROM past_bookings JOIN named_counterparts USING (counterpart)
    WHERE days_ago <= 365
)
SELECT customer_id, counterpart, if(sum(amount) > 0, 'INBOUND', 'OUTBOUND') AS direction,
       count(*) AS payment_count, sum(amount)::DECIMAL(28, 2) AS sum_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       last(amount ORDER BY booked_ms, seq) AS last_amount,
       min(booked_ms) AS first_ms, max(booked_ms) AS last_ms,
       coalesce(avg(gap), 0) / 86400000 AS avg_interval_days,
       last_ms + floor(coalesce(avg(gap), 0))::BIGINT AS expected_next_ms,
       count(DISTINCT ceil(days_ago / 30))::INT AS months_active,
       first(merchant_category ORDER BY category_uses DESC, merchant_category)
           FILTER (merchant_category IS NOT NULL) AS merchant_category,
       count(*) >= 3 AND stddev_pop(gap) < 0.30 * avg(gap) AS is_recurring,
       count(*) >= 3 AND stddev_pop(gap) < 0.30 * avg(gap)
           AND stddev_pop(amount) < 0.15 * abs(avg(amount)) AS is_subscription,
       stddev_pop(gap) AS gap_deviation, any_value(as_of_ms) AS as_of_ms
FROM payments
GROUP BY customer_id, counterpart
