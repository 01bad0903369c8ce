WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
    ) AS fields
    FROM attribution_lines
), counted AS (
    SELECT *, TRY_CAST(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
        list_transform(fields, lambda f: TRY_CAST(regexp_extract(f, '^[-+]?\d+$') AS BIGINT))
            AS counts
    FROM split
)
SELECT line_id, app, sandbox, feed, date,
    fields[2] AS tracker_token, fields[3] AS network, fields[4] AS campaign, fields[5] AS adgroup,
    fields[6] AS creative, fields[7] AS region, fields[8] AS os_name,
    if(feed = 'traffic', counts[9], NULL) AS clicks,
    if(feed = 'traffic', counts[10], NULL) AS installs,
    if(feed = 'traffic', counts[11], NULL) AS sessions,
    if(feed = 'revenue', counts[9], NULL) AS revenue_events,
    TRY_CAST(if(feed = 'revenue', regexp_extract(fields[10], '^[-+]?[\d.]+$'), NULL)
        AS DECIMAL(18, 2)) AS revenue
FROM counted
WHERE len(fields) = CASE feed WHEN 'traffic' THEN 11 WHEN 'revenue' THEN 10 END AND date IS NOT NULL
