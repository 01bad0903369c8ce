-- uses: email_campaign_kpis, session_entry
WITH mailings AS (
    SELECT name, count(*) AS campaigns, CAST(coalesce(sum(sent), 0) AS BIGINT) AS sent,
        CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
    FROM email_campaign_kpis
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT name, campaigns, sent, clicks, count(session_id) AS sessions,
    count(DISTINCT user_id) AS users,
    CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(18, 2)) AS revenue,
    CAST(coalesce(sum(s.revenue), 0) AS DOUBLE) / nullif(sent, 0) AS revenue_per_send
FROM mailings LEFT JOIN session_entry s ON campaign = name AND lower(medium) = 'email'
GROUP BY 1, 2, 3, 4
