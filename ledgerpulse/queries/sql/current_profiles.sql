-- The profile at the last event, overlaid with the master rows that arrived after it.
-- uses: profile_snapshots, master_changes
WITH last_events AS (
    SELECT s.*, t.position, t.events_so_far
    FROM profile_snapshots s JOIN customer_timeline t USING (kind, seq)
    QUALIFY row_number() OVER (PARTITION BY s.customer_id ORDER BY t.position DESC) = 1
), afterwards AS (
    SELECT m.customer_id,
           arg_min(m.current_balance, t.position) FILTER (m.current_balance != 0) AS opening,
           arg_max([m.segment], t.position) FILTER (m.kind IN ('CRM', 'CUSTOMER')) AS segment,
           arg_max(coalesce(c.push_ignore_streak, 0), t.position) FILTER (m.kind = 'CRM') AS streak,
           arg_max(coalesce(m.credit_line_usage_pct, 0), t.position) FILTER (m.kind = 'LOAN') AS usage_pct
    FROM master_changes m
    JOIN customer_timeline t USING (kind, seq)
    LEFT JOIN crm_changes c ON c.seq = m.seq
    LEFT JOIN last_events e ON e.customer_id = m.customer_id
    WHERE m.counts AND t.position > coalesce(e.position, 0)
    GROUP BY m.customer_id
)
SELECT customer_id, coalesce(e.events_so_far, 0) AS event_count,
       coalesce(nullif(e.balance, 0), a.opening, 0)::DECIMAL(28, 2) AS balance,
       CASE WHEN a.segment IS NOT NULL THEN a.segment[1]
            WHEN e.seq IS NOT NULL THEN e.segment ELSE 'retail' END AS segment,
       coalesce(a.streak, e.streak, 0)::INT AS streak,
       coalesce(a.usage_pct::DOUBLE, e.usage_pct, 0) AS usage_pct,
       e.adopted_seq, coalesce(e.w7_sum, 0) AS w7_sum, coalesce(e.wire_count, 0) AS wire_count
FROM (SELECT DISTINCT customer_id FROM customer_timeline)
LEFT JOIN last_events e USING (customer_id)
LEFT JOIN afterwards a USING (customer_id)
