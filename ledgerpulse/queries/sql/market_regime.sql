-- uses: attach_market_context
SELECT c.seq AS tick_seq, c.ecb_delta < 0 AS favourable, c.btp_bund_spread > 200 AS stressed,
       count(e.seq) AS event_count, count(DISTINCT e.customer_id) AS customer_count
FROM market_context c LEFT JOIN attach_market_context e ON e.tick_seq = c.seq
GROUP BY c.seq, c.ecb_delta, c.btp_bund_spread
