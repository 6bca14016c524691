-- uses: next_best_action
WITH alerted AS (
    SELECT customer_id, bool_or(next_action = 'ESCALATE_RISK') AS escalated,
           max(list_position(['LOW', 'MEDIUM', 'HIGH'], urgency)) AS level,
           count(*) AS alert_count, max(record_ts) AS last_alert_at
    FROM next_best_action JOIN activity USING (kind, seq, customer_id)
    WHERE next_action IN ('NOTIFY_BANKER', 'ESCALATE_RISK')
      AND strftime(make_timestamp(epoch_us(record_ts)), '%Y-%m') = '2025-07'
    GROUP BY customer_id
), managed AS (
    SELECT customer_id, last(relationship_mgr ORDER BY record_ts, seq) AS relationship_mgr
    FROM crm_changes GROUP BY customer_id
)
SELECT relationship_mgr,
       row_number() OVER (PARTITION BY relationship_mgr ORDER BY
           escalated DESC, level DESC, alert_count DESC, last_alert_at DESC, customer_id)::INT AS position,
       customer_id, if(escalated, 'ESCALATE_RISK', 'NOTIFY_BANKER') AS next_action,
       ['LOW', 'MEDIUM', 'HIGH'][level] AS urgency, alert_count, last_alert_at
FROM alerted JOIN managed USING (customer_id)
WHERE relationship_mgr IS NOT NULL
QUALIFY position <= 20
