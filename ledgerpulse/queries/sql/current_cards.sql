-- uses: card_state
SELECT s.* EXCLUDE (seq), s.seq AS last_seq
FROM card_state s JOIN card_changes c ON c.seq = s.seq
QUALIFY row_number() OVER (PARTITION BY s.customer_id, s.card_id ORDER BY record_ts DESC, s.seq DESC) = 1
