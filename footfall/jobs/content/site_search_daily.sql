-- uses: pageview_steps
SELECT date AS search_date, view_name, count(*) FILTER (is_exit) AS search_exits,
    count(DISTINCT (session_id, search_term)) AS search_uniques,
    count(*) FILTER (next_term != search_term) AS search_refinements,
    count(*) AS search_result_views
FROM pageview_steps
WHERE search_term IS NOT NULL
GROUP BY 1, 2
