-- Every alert of every rule, with its code's place in the list and the response to it.
-- uses: real_estate_intent, sme_credit_stress, pre_churn, investment_opportunity, anomalous_wire
-- uses: category_spend_shift, category_income_share, card_limit_usage, card_block_risk
-- uses: large_outflow, counterpart_amount_shift, new_subscription, subscription_price_increase
SELECT coalesce(kind, 'TRANSACTION') AS kind, seq, customer_id, pattern, code, urgency, action,
       place, card_id
FROM (
    FROM real_estate_intent
    UNION ALL BY NAME FROM sme_credit_stress
    UNION ALL BY NAME FROM pre_churn
    UNION ALL BY NAME FROM investment_opportunity
    UNION ALL BY NAME FROM anomalous_wire
    UNION ALL BY NAME FROM category_spend_shift
    UNION ALL BY NAME FROM category_income_share
    UNION ALL BY NAME FROM card_limit_usage
    UNION ALL BY NAME FROM card_block_risk
    UNION ALL BY NAME FROM large_outflow
    UNION ALL BY NAME FROM counterpart_amount_shift
    UNION ALL BY NAME FROM new_subscription
    UNION ALL BY NAME FROM subscription_price_increase
)
JOIN (VALUES
    (1, 'P-01', 'HIGH', 'NOTIFY_BANKER'),
    (2, 'P-02-PHASE1', 'MEDIUM', 'NOTIFY_BANKER'),
    (3, 'P-02-PHASE2', 'HIGH', 'ESCALATE_RISK'),
    (4, 'P-03-PHASE1', 'MEDIUM', 'SEND_PUSH_CLIENT'),
    (5, 'P-04', 'HIGH', 'NOTIFY_BANKER'),
    (6, 'P-05', 'MEDIUM', 'NOTIFY_BANKER'),
    (7, 'I-07', 'LOW', 'SILENT'),
    (8, 'I-09', 'LOW', 'SILENT'),
    (9, 'I-10', 'LOW', 'SILENT'),
    (10, 'I-12', 'MEDIUM', 'SEND_PUSH_CLIENT'),
    (11, 'I-16', 'MEDIUM', 'NOTIFY_BANKER'),
    (12, 'I-17', 'HIGH', 'SEND_PUSH_CLIENT'),
    (13, 'I-18', 'LOW', 'SILENT'),
    (14, 'I-01', 'LOW', 'NOTIFY_BANKER'),
    (15, 'I-02', 'LOW', 'SILENT'),
    (16, 'I-03', 'LOW', 'NOTIFY_BANKER'),
    (17, 'I-04', 'MEDIUM', 'NOTIFY_BANKER'),
    (18, 'I-13', 'LOW', 'SILENT'),
    (19, 'I-14', 'LOW', 'SEND_PUSH_CLIENT')
) responses(place, code, urgency, action) ON code = split_part(pattern, ':', 1)
