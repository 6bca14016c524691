-- uses: fired_patterns
SELECT customer_id, code, min(record_ts) AS started_at, max(record_ts) AS ended_at, count(*) AS hits
FROM (
    SELECT *, count(*) FILTER (pause_us > 604800000000)
                  OVER (PARTITION BY customer_id, code ORDER BY record_ts) AS episode
    FROM (
        SELECT *, epoch_us(record_ts)
                      - lag(epoch_us(record_ts)) OVER (PARTITION BY customer_id, code ORDER BY record_ts)
                      AS pause_us
        FROM (SELECT DISTINCT kind, seq, code FROM fired_patterns) JOIN activity USING (kind, seq)
    )
)
GROUP BY customer_id, code, episode
