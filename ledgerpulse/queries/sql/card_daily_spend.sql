-- uses: active_credit_cards
WITH purchases AS (
    SELECT seq, customer_id, card_id, record_ts, -amount AS price,
           floor(epoch_ms(record_ts) / 86400000) AS day
    FROM bank_transactions
    WHERE channel IN ('pos', 'online') AND amount < 0
), days AS (
    SELECT p.seq, p.customer_id, p.card_id, back,
           coalesce(sum(q.price) FILTER (q.day = p.day - back), 0)::DECIMAL(28, 2) AS spent
    FROM purchases p
    JOIN purchases q ON q.customer_id = p.customer_id AND q.card_id = p.card_id
        AND q.day > p.day - 7 AND (q.record_ts, q.seq) <= (p.record_ts, p.seq),
    range(7) AS week(back)
    GROUP BY p.seq, p.customer_id, p.card_id, back
)
SELECT seq, customer_id, card_id, list(spent ORDER BY back DESC) AS daily_spend_7d,
       sum(spent)::DOUBLE / 7 AS avg_daily_spend, plafond_available,
       plafond_available::DOUBLE / avg_daily_spend AS days_until_exhaustion
FROM days LEFT JOIN active_credit_cards USING (seq, customer_id, card_id)
GROUP BY seq, customer_id, card_id, plafond_available
