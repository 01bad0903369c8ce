-- The latest readable summary of each campaign id.
WITH summaries AS (
    SELECT *, TRY_CAST(body AS JSON) -> 'data' AS counts
    FROM email_responses
    WHERE kind = 'summary' AND campaign_id IS NOT NULL
)
SELECT campaign_id, response_id, fetched_at,
    TRY_CAST(regexp_extract(counts ->> 'sent', '^\d+$') AS BIGINT) AS sent,
    TRY_CAST(regexp_extract(counts ->> 'opened', '^\d+$') AS BIGINT) AS opened,
    TRY_CAST(regexp_extract(counts ->> 'unique_clicks', '^\d+$') AS BIGINT) AS unique_clicks,
    TRY_CAST(regexp_extract(counts ->> 'unsubscribe', '^\d+$') AS BIGINT) AS unsubscribe
FROM summaries
WHERE json_type(counts) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at DESC, response_id DESC) = 1
