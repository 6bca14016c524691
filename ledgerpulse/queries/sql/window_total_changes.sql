-- Two runs from scratch, a week apart, compared.
WITH runs AS (
    SELECT run, customer_id, window_days, count(*) AS txn_count, sum(amount) AS sum_amt
    FROM (SELECT *, unnest([30, 90, 180, 365]) AS window_days
          FROM (SELECT *, unnest([1, 2]) AS run,
                       unnest(['2025-06-24 00:00:00+00', '2025-07-01 00:00:00+00']::TIMESTAMPTZ[]) AS run_at
                FROM bank_transactions))
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND record_ts < run_at
      AND transaction_date < run_at AND transaction_date >= run_at - to_hours(24 * window_days)
    GROUP BY run, customer_id, window_days
)
SELECT customer_id, window_days, coalesce(b.txn_count, 0) AS txn_count,
       coalesce(b.sum_amt, 0)::DECIMAL(28, 2) AS sum_amt,
       CASE WHEN a.run IS NULL THEN 'inserted' WHEN b.run IS NULL THEN 'removed'
            WHEN a.txn_count != b.txn_count OR a.sum_amt != b.sum_amt THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (FROM runs WHERE run = 1) a FULL JOIN (FROM runs WHERE run = 2) b USING (customer_id, window_days)
