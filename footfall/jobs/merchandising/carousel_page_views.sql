-- uses: carousel_hits
SELECT date, view_name, list_name, page_path, count(*) AS page_views
FROM carousel_hits
WHERE hit_type = 'pageview'
GROUP BY ALL
