-- uses: weekly_spend_stats
SELECT kind, seq, customer_id, w7_sum, w30_avg_amt,
       if(w30_avg_amt = 0, 0, (w7_sum::DOUBLE - w30_avg_amt / 4.33) / (w30_avg_amt / 4.33) * 100)
           AS delta_pct
FROM baselined_events JOIN weekly_spend_stats USING (kind, seq, customer_id)
