-- uses: local_hits
SELECT date, view_name, left(h.page_path, 300) AS page_path, count(*) AS page_views
FROM local_hits h
WHERE hit_type = 'pageview' AND contains(h.page_path, '/faq/') AND date <= DATE '2021-04-08'
GROUP BY date, view_name, h.page_path
