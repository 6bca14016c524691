-- The five master feeds, with whether each row may change a profile.
SELECT kind, seq, customer_id, record_ts, entity_id, segment, current_balance,
       credit_line_usage_pct, plafond_used, counts
FROM (
    SELECT 'ACCOUNT' AS kind, account_id AS entity_id, status = 'active' AS counts, * FROM account_changes
    UNION ALL BY NAME
    SELECT 'CRM' AS kind, profile_id AS entity_id, true AS counts, * FROM crm_changes
    UNION ALL BY NAME
    SELECT 'LOAN' AS kind, loan_id AS entity_id, true AS counts, * FROM loan_changes
    UNION ALL BY NAME
    SELECT 'CARD' AS kind, card_id AS entity_id, card_id IS NOT NULL AS counts, * FROM card_changes
    UNION ALL BY NAME
    SELECT 'CUSTOMER' AS kind, customer_id AS entity_id, is_active AS counts, * FROM customer_changes
)
WHERE customer_id IS NOT NULL
