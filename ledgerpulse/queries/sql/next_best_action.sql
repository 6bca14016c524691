-- uses: stand_in_scores
SELECT kind, seq, customer_id, count(pattern)::INT AS pattern_count,
       coalesce(arg_max(urgency, list_position(['LOW', 'MEDIUM', 'HIGH'], urgency))
                    FILTER (scored), 'SILENT') AS urgency,
       coalesce(arg_max(action, list_position(['SEND_PUSH_CLIENT', 'NOTIFY_BANKER', 'ESCALATE_RISK'], action))
                    FILTER (scored), 'SILENT') AS next_action
FROM stand_in_scores LEFT JOIN fired_patterns USING (kind, seq, customer_id)
GROUP BY kind, seq, customer_id
