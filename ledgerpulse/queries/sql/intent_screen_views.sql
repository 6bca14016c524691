-- uses: placed_events
SELECT kind, seq, customer_id,
       count(*) FILTER (regexp_matches(screen_name, 'mutui|simulazione')) OVER week AS mortgage_views,
       count(*) FILTER (regexp_matches(screen_name, 'investimenti|fondi')) OVER week AS investment_views
FROM placed_events
WINDOW week AS (PARTITION BY customer_id, week_epoch ORDER BY position)
