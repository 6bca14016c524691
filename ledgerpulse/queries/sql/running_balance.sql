-- Steps from one active account row to the next, applying the transactions in between.
-- uses: placed_events
WITH RECURSIVE moves AS (
    SELECT t.kind, t.seq, t.customer_id, coalesce(a.current_balance, 0) AS snapshot,
           count(a.seq) OVER so_far AS snapshots, sum(coalesce(e.amount, 0)) OVER so_far AS flow
    FROM customer_timeline t
    LEFT JOIN placed_events e ON e.kind = t.kind AND e.seq = t.seq
    LEFT JOIN (SELECT 'ACCOUNT' AS kind, * FROM account_changes) a ON a.kind = t.kind AND a.seq = t.seq
    WHERE e.seq IS NOT NULL OR a.status = 'active'
    WINDOW so_far AS (PARTITION BY t.customer_id ORDER BY t.position)
), at_snapshot(customer_id, snapshots, flow, balance) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, 0::DECIMAL(38, 2), 0::DECIMAL(38, 2) FROM moves
    UNION ALL
    SELECT m.customer_id, m.snapshots, m.flow,
           coalesce(nullif(p.balance + m.flow - p.flow, 0), m.snapshot)
    FROM at_snapshot p
    JOIN moves m ON m.kind = 'ACCOUNT' AND m.customer_id = p.customer_id AND m.snapshots = p.snapshots + 1
)
SELECT kind, seq, customer_id, (s.balance + m.flow - s.flow)::DECIMAL(28, 2) AS balance
FROM moves m JOIN at_snapshot s USING (customer_id, snapshots)
WHERE kind != 'ACCOUNT'
