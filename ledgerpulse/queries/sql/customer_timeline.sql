-- Every row of the eight customer feeds, numbered in arrival order.
SELECT kind, seq, customer_id, record_ts,
       row_number() OVER history AS position,
       count(*) FILTER (kind IN ('APP', 'TRANSACTION')) OVER history AS events_so_far
FROM (
    SELECT 0 AS kind_rank, 'CUSTOMER' AS kind, seq, customer_id, record_ts FROM customer_changes
    UNION ALL SELECT 1, 'CRM', seq, customer_id, record_ts FROM crm_changes
    UNION ALL SELECT 2, 'ACCOUNT', seq, customer_id, record_ts FROM account_changes
    UNION ALL SELECT 3, 'LOAN', seq, customer_id, record_ts FROM loan_changes
    UNION ALL SELECT 4, 'CARD', seq, customer_id, record_ts FROM card_changes
    UNION ALL SELECT 5, 'BASELINE', seq, customer_id, record_ts FROM customer_baselines
    UNION ALL SELECT 6, 'APP', seq, customer_id, record_ts FROM app_events
    UNION ALL SELECT 7, 'TRANSACTION', seq, customer_id, record_ts FROM bank_transactions
)
WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY record_ts, kind_rank, seq)
