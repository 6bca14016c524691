-- Raw records with their row image and the reason, if any, for which they are not accepted.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM feed_records
), images AS (
    SELECT *, if(topic = 'baselines', document, json_extract(document, '$.after')) AS image FROM parsed
)
SELECT *,
       CASE topic WHEN 'baselines' THEN image ->> 'customerId'
                  WHEN 'market_data' THEN image ->> 'metric_name'
                  ELSE image ->> 'customer_id' END AS key_text,
       CASE WHEN topic = 'transactions' THEN image ->> 'transaction_date'
            WHEN topic = 'app_events' THEN image ->> 'event_timestamp'
            WHEN topic IN ('crm_profiles', 'cards') THEN image ->> 'updated_at' END AS time_text,
       CASE WHEN regexp_full_match(time_text,
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
            THEN floor(epoch_us(try_cast(time_text AS TIMESTAMPTZ)) / 1000)::BIGINT END AS time_ms,
       CASE WHEN topic NOT IN ('transactions', 'app_events', 'market_data', 'accounts', 'crm_profiles',
                               'loans', 'cards', 'customers', 'baselines') THEN 'other_topic'
            WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*(null)?[ \t\r\n]*') THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'no_image'
            WHEN key_text IS NULL THEN 'no_key'
            WHEN time_text IS NOT NULL AND time_ms IS NULL THEN 'bad_time' END AS reason
FROM images
