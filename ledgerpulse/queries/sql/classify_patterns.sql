-- uses: fired_patterns
SELECT * EXCLUDE (place, card_id) FROM fired_patterns
