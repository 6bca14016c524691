-- The events on which rules may fire.
-- uses: baselined_events
SELECT * EXCLUDE (card_id, is_recurring) FROM baselined_events WHERE NOT is_cold_start
