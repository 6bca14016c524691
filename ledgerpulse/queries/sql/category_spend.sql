-- uses: adoptions
SELECT e.seq, e.customer_id, e.merchant_category,
       coalesce(b.merchant_cat_amounts_30d[e.merchant_category], 0)
           + coalesce(sum(-amount) FILTER (spends) OVER so_far, 0)::DOUBLE AS cat_amount,
       coalesce(b.merchant_cat_counts_30d[e.merchant_category], 0)
           + count(*) FILTER (spends) OVER so_far AS cat_count,
       coalesce(b.merchant_cat_avg_amounts_90d[e.merchant_category], 0) AS cat_avg90
FROM (SELECT *, amount < 0 AND merchant_category != '' AS spends FROM adoptions) e
LEFT JOIN customer_baselines b ON b.seq = e.adopted_seq
WHERE e.merchant_category IS NOT NULL
WINDOW so_far AS (PARTITION BY e.customer_id, adopted_seq, e.merchant_category ORDER BY position)
