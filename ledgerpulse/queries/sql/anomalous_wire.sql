-- uses: judged_events, wire_origin
SELECT seq, customer_id, 'P-05' AS pattern, wire_count, from_app_share, gap_s
FROM judged_events JOIN wire_origin USING (kind, seq, customer_id)
WHERE channel IN ('wire', 'instant') AND wire_count >= 3 AND from_app_share >= 0.80
  AND (gap_s IS NULL OR gap_s > 30)
