-- uses: session_entry, classify_pages
WITH breadth AS (
    SELECT session_id, count(DISTINCT [page_path]) AS pages
    FROM session_hits WHERE hit_type = 'pageview' GROUP BY session_id
)
SELECT date, view_name, page_type, left(page_key, 195) AS page_key,
    left(coalesce(source, '(not set)') || ' / ' || coalesce(medium, '(not set)'), 195)
        AS source_medium,
    CAST(sum(page_views) AS BIGINT) AS page_views, CAST(sum(pages) AS BIGINT) AS unique_page_views
FROM session_entry JOIN breadth USING (session_id) JOIN classify_pages ON page_path = landing_path
WHERE date <= DATE '2021-04-08'
    AND page_rule NOT IN ('/incredible-offers', '/profile/', '/checkout', '/cash-on-delivery')
GROUP BY 1, 2, 3, 4, 5
