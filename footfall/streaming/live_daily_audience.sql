-- uses: session_hits
SELECT date, view_name, count(*) AS hits, count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions, count(*) FILTER (hit_type = 'pageview') AS page_views,
    count(DISTINCT (session_id, page_path)) FILTER (hit_type = 'pageview') AS unique_page_views
FROM session_hits
GROUP BY ALL
