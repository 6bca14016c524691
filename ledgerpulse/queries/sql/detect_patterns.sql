-- uses: fired_patterns
SELECT kind, seq, customer_id,
       coalesce(list(pattern ORDER BY place, f.card_id) FILTER (pattern IS NOT NULL), []) AS patterns
FROM activity LEFT JOIN fired_patterns f USING (kind, seq, customer_id)
GROUP BY kind, seq, customer_id
