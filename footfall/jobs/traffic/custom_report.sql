-- uses: sourced_hits, first_pageviews
SELECT CAST(date_trunc('month', date) AS DATE) AS month, medium, device,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions,
    count(*) AS hits,
    count(*) FILTER (hit_type = 'pageview') AS page_views,
    count(DISTINCT (session_id, page_path)) FILTER (hit_type = 'pageview') AS unique_page_views,
    count(*) FILTER (hit_id IN (SELECT hit_id FROM first_pageviews)) AS new_users,
    count(*) FILTER (hit_type = 'event') AS total_events,
    count(DISTINCT (session_id, event_category, event_action, event_label))
        FILTER (hit_type = 'event') AS unique_events
FROM sourced_hits
WHERE regexp_matches(page_path, '^/(search|brand|main)/')
GROUP BY 1, 2, 3
