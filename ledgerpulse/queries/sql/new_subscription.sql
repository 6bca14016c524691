-- uses: counterpart_events
SELECT seq, customer_id, 'I-13:' || counterpart AS pattern, first_seen_date
FROM counterpart_events
WHERE amount < 0 AND is_recurring AND payment_count_12m >= 3
  AND first_seen_date >= epoch_us(record_ts) // 1000 - 180 * 86400000::BIGINT
