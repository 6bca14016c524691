-- uses: baselined_events, running_balance
SELECT kind, seq, customer_id, balance,
       coalesce(arg_max(earlier::DOUBLE - w30_sum_amt, position)
                    FILTER (adopted_now AND earlier > 0 AND w30_sum_amt != 0)
                    OVER (PARTITION BY customer_id ORDER BY position), 0) AS balance_30d_ago,
       if(balance_30d_ago = 0, 0, (balance::DOUBLE - balance_30d_ago) / abs(balance_30d_ago) * 100)
           AS balance_delta_pct
FROM (SELECT *, balance - coalesce(amount, 0) AS earlier
      FROM baselined_events JOIN running_balance USING (kind, seq, customer_id))
