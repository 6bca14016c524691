-- The count is folded event by event: first lifted to an adopted baseline's, then incremented.
-- uses: baselined_events
WITH gaps AS (
    SELECT *, coalesce(channel IN ('wire', 'instant'), false) AS is_wire,
           arg_max(ts_ms, position) FILTER (kind = 'APP')
               OVER (PARTITION BY customer_id ORDER BY position) AS app_ms,
           if(is_wire AND app_ms > 0, trunc((ts_ms - app_ms) / 1000)::BIGINT, NULL) AS gap_s
    FROM baselined_events
), counts AS (
    SELECT *, count(*) FILTER (gap_s <= 30) OVER week AS from_app_count,
           list([if(adopted_now, baseline_wires, 0), is_wire::BIGINT]) OVER week AS steps
    FROM gaps
    WINDOW week AS (PARTITION BY customer_id, week_epoch ORDER BY position)
), folded AS (
    SELECT *, list_reduce(steps, lambda n, step: [greatest(n[1], step[1]) + step[2]], [0::BIGINT])[1]
                  AS wire_count
    FROM counts
)
SELECT kind, seq, customer_id, wire_count, from_app_count,
       coalesce(arg_max(from_app_count / wire_count, position) FILTER (is_wire)
                    OVER (PARTITION BY customer_id, week_epoch ORDER BY position), 0) AS from_app_share,
       gap_s
FROM folded
