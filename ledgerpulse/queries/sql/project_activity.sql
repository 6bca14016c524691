-- uses: union_activity
SELECT * FROM union_activity
UNION ALL BY NAME
SELECT 'CARD' AS kind, seq, customer_id, card_id AS event_id,
       coalesce(floor(epoch_us(updated_at) / 1000), 0)::BIGINT AS ts_ms
FROM card_changes WHERE customer_id IS NOT NULL
