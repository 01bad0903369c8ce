-- uses: session_hits
SELECT date, view_name, left(nullif(content_group, '(not set)'), 295) AS supply_category,
    count(*) AS page_views, count(DISTINCT (session_id, page_path)) AS unique_page_views
FROM session_hits
WHERE hit_type = 'pageview' AND date <= DATE '2021-04-08'
GROUP BY date, view_name, nullif(content_group, '(not set)')
