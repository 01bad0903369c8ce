-- uses: read_attribution_feed, white_space
WITH latest AS (
    SELECT *, struct_pack(
        app, sandbox, date, tracker_token, network, campaign, adgroup, creative, region, os_name
    ) AS k
    FROM read_attribution_feed
    WHERE date <= DATE '2021-04-07'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY k, feed)
), merged AS (
    SELECT *
    FROM (SELECT k, clicks, installs, sessions FROM latest WHERE feed = 'traffic')
    FULL JOIN (SELECT k, revenue_events, revenue FROM latest WHERE feed = 'revenue') USING (k)
)
SELECT k.app, k.sandbox, k.date,
    left(trim(k.tracker_token, blanks), 20) AS tracker_token,
    left(trim(k.network, blanks), 100) AS network,
    left(trim(k.campaign, blanks), 300) AS campaign,
    left(trim(k.adgroup, blanks), 500) AS adgroup,
    left(trim(k.creative, blanks), 500) AS creative,
    left(trim(k.region, blanks), 20) AS region,
    left(trim(k.os_name, blanks), 20) AS os_name,
    coalesce(clicks, 0) AS clicks, coalesce(installs, 0) AS installs,
    coalesce(sessions, 0) AS sessions, coalesce(revenue_events, 0) AS revenue_events,
    CAST(trunc(coalesce(revenue, 0)) AS BIGINT) AS revenue
FROM merged, white_space
