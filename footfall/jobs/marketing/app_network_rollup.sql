-- uses: app_attribution
WITH live AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, app,
        coalesce(network, '(not set)') AS network, coalesce(campaign, '(not set)') AS campaign,
        clicks, installs, revenue
    FROM app_attribution
    WHERE NOT sandbox
)
SELECT month, app,
    CASE grouping(network, campaign) WHEN 0 THEN 'campaign' WHEN 1 THEN 'network' ELSE 'app' END
        AS level,
    network, campaign, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(installs) AS BIGINT) AS installs, CAST(sum(revenue) AS BIGINT) AS revenue,
    sum(installs) / nullif(sum(clicks), 0) AS install_rate,
    sum(revenue) / nullif(sum(installs), 0) AS revenue_per_install
FROM live
GROUP BY month, app, ROLLUP (network, campaign)
