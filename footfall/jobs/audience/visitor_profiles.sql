-- uses: local_hits
SELECT view_name, user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits,
    first(hit_id ORDER BY ts, hit_id) FILTER (hit_type = 'pageview') AS first_pageview_id,
    first(date ORDER BY ts, hit_id) FILTER (hit_type = 'pageview') AS first_date,
    first(page_path ORDER BY ts, hit_id) FILTER (hit_type = 'pageview') AS first_page_path
FROM local_hits
GROUP BY ALL
