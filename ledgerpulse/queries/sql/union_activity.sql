-- uses: activity
SELECT kind, seq, customer_id, event_id, ts_ms, amount, merchant_category, description FROM activity
