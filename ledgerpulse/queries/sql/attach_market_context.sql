-- uses: activity, market_context
SELECT e.kind, e.seq, e.customer_id, m.seq AS tick_seq, ecb_rate, ecb_direction, btp_bund_spread,
       irs_10y, inflation_rate
FROM activity e
ASOF LEFT JOIN (
    SELECT c.*, t.record_ts FROM market_context c JOIN market_ticks t ON t.seq = c.seq
    QUALIFY c.seq = max(c.seq) OVER (PARTITION BY t.record_ts)
) m ON e.record_ts >= m.record_ts
