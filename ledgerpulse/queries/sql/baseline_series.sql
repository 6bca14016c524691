-- The three bucket series of every received baseline.
SELECT seq, customer_id, series, list_transform(coalesce(sums, []), lambda y: coalesce(y, 0)) AS sums
FROM (SELECT *, unnest(['w30_weekly', 'w90_monthly', 'w180_monthly']) AS series,
             unnest([w30_weekly_sums, w90_monthly_sums, w180_monthly_sums]) AS sums
      FROM customer_baselines WHERE customer_id IS NOT NULL)
