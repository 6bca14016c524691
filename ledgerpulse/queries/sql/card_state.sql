SELECT *, plafond_limit - plafond_used AS plafond_available
FROM (
    SELECT seq, customer_id, card_id, card_number AS card_token, card_type, status,
           coalesce(last_value(plafond_limit IGNORE NULLS) OVER so_far, 0) AS plafond_limit,
           coalesce(last_value(plafond_used IGNORE NULLS) OVER so_far, 0) AS plafond_used,
           coalesce(last_value(billing_cycle_day IGNORE NULLS) OVER so_far, 0)::INT AS billing_cycle_day
    FROM card_changes
    WHERE customer_id IS NOT NULL AND card_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id, card_id ORDER BY record_ts, seq)
)
