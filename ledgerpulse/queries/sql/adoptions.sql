-- Events with the versions of the baselines in force.
-- uses: placed_events, lookup_baseline
SELECT *,
       arg_max(looked_up_seq, position) FILTER (adopted_now) OVER so_far AS adopted_seq,
       arg_max(looked_up_seq, position) FILTER (adopted_now AND lists_counterparts) OVER so_far
           AS counterparts_seq
FROM (
    SELECT e.*, l.looked_up_seq, cardinality(b.counterparts) > 0 AS lists_counterparts,
           coalesce(l.computed_at > greatest(0, max(l.computed_at) OVER (
               PARTITION BY e.customer_id ORDER BY position
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), false) AS adopted_now
    FROM placed_events e
    JOIN lookup_baseline l USING (kind, seq)
    LEFT JOIN customer_baselines b ON b.seq = l.looked_up_seq
)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY position)
