-- uses: crm_state
SELECT kind, seq, customer_id,
       coalesce(arg_max((session_duration_s::DOUBLE - avg_session_s) / avg_session_s * 100, position)
                    FILTER (session_duration_s > 0 AND avg_session_s > 0)
                    OVER (PARTITION BY customer_id ORDER BY position), 0) AS session_delta_pct
FROM placed_events JOIN crm_state USING (kind, seq, customer_id)
