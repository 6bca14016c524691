-- Transactions with a known counterpart, their size and the usual size.
-- uses: judged_events, lookup_counterpart
SELECT c.*, e.record_ts, e.amount, abs(e.amount)::DOUBLE AS paid, abs(c.avg_amount_12m) AS usual
FROM lookup_counterpart c JOIN judged_events e ON e.kind = 'TRANSACTION' AND e.seq = c.seq
WHERE c.found
