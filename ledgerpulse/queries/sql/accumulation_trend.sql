-- uses: trend_slopes, latest_baselines
SELECT customer_id, series, slope, len(replace(months, '.', ''))::INT AS deviations,
       points >= 2 AND estimated_monthly_income > 0 AND slope >= estimated_monthly_income * 0.10
           AND deviations <= points // 2 AND NOT contains(months, 'xx') AS valid
FROM (
    SELECT *, coalesce(array_to_string(list_transform(sums, lambda y: if(y < slope * 0.70, 'x', '.')), ''), '')
                  AS months
    FROM latest_baselines
    JOIN baseline_series USING (seq, customer_id)
    JOIN trend_slopes USING (seq, customer_id, series)
    WHERE series != 'w30_weekly'
)
