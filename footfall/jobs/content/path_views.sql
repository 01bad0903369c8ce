-- Page views, their sessions and new users per day, view and raw path.
-- uses: session_hits, first_pageviews
SELECT date, view_name, page_path, count(*) AS page_views,
    count(DISTINCT session_id) AS unique_page_views,
    count(*) FILTER (hit_id IN (SELECT hit_id FROM first_pageviews)) AS new_users
FROM session_hits
WHERE hit_type = 'pageview'
GROUP BY 1, 2, 3
