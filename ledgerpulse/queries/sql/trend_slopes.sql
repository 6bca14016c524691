-- uses: baseline_series
SELECT seq, customer_id, series, len(sums)::INT AS points, if(points < 2, 0, fitted) AS slope
FROM baseline_series
LEFT JOIN (
    SELECT seq, series, regr_slope(y, x) AS fitted
    FROM (SELECT *, unnest(sums) AS y, unnest(range(len(sums))) AS x FROM baseline_series)
    GROUP BY seq, series
) USING (seq, series)
