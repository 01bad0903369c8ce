-- uses: session_hits, detect_automated_visitors
SELECT date, view_name, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (hit_type = 'pageview') AS page_views
FROM session_hits JOIN detect_automated_visitors USING (user_id)
WHERE NOT is_automated
GROUP BY ALL
