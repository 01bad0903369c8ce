-- uses: session_hits
WITH sessions AS (
    SELECT session_id, view_name, user_id, date, min(ts) AS start_ts, max(ts) AS end_ts,
        arg_min(page_path, hit_no) FILTER (hit_type = 'pageview' AND page_path IS NOT NULL)
            AS landing_path,
        arg_min(hit_id, hit_no) FILTER (source IS NOT NULL) AS origin_id,
        count(*) AS hits,
        count(*) FILTER (hit_type = 'pageview') AS page_views,
        CAST(coalesce(sum(revenue) FILTER (hit_type = 'purchase'), 0) AS DECIMAL(18, 2)) AS revenue
    FROM session_hits
    GROUP BY ALL
)
SELECT s.session_id, s.view_name, s.user_id, s.date, start_ts, end_ts, landing_path,
    source, medium, campaign, keyword, ad_content, s.hits, page_views, s.revenue
FROM sessions s LEFT JOIN session_hits origin ON origin.hit_id = origin_id
