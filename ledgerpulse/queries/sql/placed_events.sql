-- Events with their position in the customer's history and their week.
-- uses: activity, customer_timeline
SELECT a.*, t.position,
       min(epoch_us(a.record_ts)) OVER (PARTITION BY a.customer_id) AS anchor_us,
       (epoch_us(a.record_ts) - anchor_us) // 604800000000 AS week_epoch
FROM activity a JOIN customer_timeline t USING (kind, seq)
