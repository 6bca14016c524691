-- uses: adoptions, named_counterparts
SELECT e.seq, e.customer_id, e.counterpart, p.token IS NOT NULL AS found, p.* EXCLUDE (version, token)
FROM adoptions e
LEFT JOIN (
    SELECT version, token, coalesce(entry.direction, 'OUTBOUND') AS direction,
           coalesce(entry.payment_count_12m, 0) AS payment_count_12m,
           coalesce(entry.avg_amount_12m, 0) AS avg_amount_12m,
           coalesce(entry.first_seen_date, 0) AS first_seen_date,
           coalesce(entry.is_recurring, false) AS is_recurring,
           coalesce(entry.is_subscription, false) AS is_subscription
    FROM (SELECT seq AS version, unnest(map_keys(counterparts)) AS token,
                 unnest(map_values(counterparts)) AS entry
          FROM customer_baselines)
    WHERE token IN (SELECT counterpart FROM named_counterparts)
) p ON p.version = e.counterparts_seq AND p.token = e.counterpart
WHERE e.kind = 'TRANSACTION'
