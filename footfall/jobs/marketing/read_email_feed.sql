-- uses: latest_campaign_summaries
WITH lists AS (
    SELECT fetched_at, response_id, json_extract(TRY_CAST(body AS JSON), '$.data[*]') AS entries
    FROM email_responses
    WHERE kind = 'campaigns'
), listed AS (
    SELECT fetched_at, response_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS n
    FROM lists
), latest AS (
    SELECT TRY_CAST(regexp_extract(entry ->> 'id', '^\d+$') AS BIGINT) AS id,
        entry ->> 'name' AS name, entry ->> 'subject' AS subject, entry ->> 'status' AS status,
        try_strptime(regexp_extract(entry ->> 'created', '^\S{10} \S{8}$'), '%Y-%m-%d %H:%M:%S')
            AS created
    FROM listed
    WINDOW newest_first AS (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, n DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT id, name, subject, created, campaign_id IS NOT NULL AS has_summary,
    sent, opened, unique_clicks, unsubscribe
FROM latest LEFT JOIN latest_campaign_summaries ON campaign_id = CAST(id AS VARCHAR)
WHERE id IS NOT NULL AND status = '3' AND created IS NOT NULL
