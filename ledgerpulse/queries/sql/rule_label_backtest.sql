-- uses: fired_patterns
WITH labelled AS (
    SELECT customer_id, last(pattern_type ORDER BY record_ts, seq) AS label
    FROM customer_changes WHERE customer_id IS NOT NULL AND pattern_type IS NOT NULL
    GROUP BY customer_id
), flagged AS (
    SELECT DISTINCT customer_id, label, code[:4] AS family FROM fired_patterns JOIN labelled USING (customer_id)
), tallies AS (
    SELECT pattern_type,
           (SELECT count(*) FROM flagged f WHERE f.family = p.family AND label = pattern_type) AS found,
           (SELECT count(*) FROM flagged f WHERE f.family = p.family) AS alerted,
           (SELECT count(*) FROM labelled WHERE label = pattern_type) AS actual
    FROM (VALUES ('real_estate', 'P-01'), ('pmi_deterioration', 'P-02'), ('pre_churn', 'P-03'),
                 ('investment_opportunity', 'P-04')) p(pattern_type, family)
)
SELECT pattern_type, found AS true_positives, alerted - found AS false_positives,
       actual - found AS false_negatives,
       found / nullif(alerted, 0) AS precision, found / nullif(actual, 0) AS recall
FROM tallies
