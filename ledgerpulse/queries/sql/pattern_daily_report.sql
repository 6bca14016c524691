-- uses: fired_patterns
WITH dated AS (
    SELECT kind, seq, customer_id, make_timestamp(epoch_us(record_ts))::DATE AS arrival_date,
           coalesce(segment, 'retail') AS segment
    FROM activity JOIN customer_state USING (kind, seq, customer_id)
)
SELECT arrival_date, segment, code, count(*) AS event_count,
       count(DISTINCT customer_id) AS customer_count, count(*) / any_value(all_events) AS event_share
FROM (SELECT *, count(*) OVER (PARTITION BY arrival_date, segment) AS all_events FROM dated)
JOIN (SELECT DISTINCT kind, seq, code FROM fired_patterns) USING (kind, seq)
GROUP BY arrival_date, segment, code
