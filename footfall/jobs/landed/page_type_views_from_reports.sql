-- uses: current_report_rows, typed_paths
SELECT date, view_name, page_type, left(page_key, 195) AS page_key,
    CAST(coalesce(sum(counts['ga:pageviews']), 0) AS BIGINT) AS page_views,
    CAST(coalesce(sum(counts['ga:uniquePageviews']), 0) AS BIGINT) AS unique_page_views
FROM current_report_rows JOIN typed_paths ON page_path = texts['ga:pagepath']
WHERE report_name = 'page_paths' AND date IS NOT NULL
GROUP BY 1, 2, 3, 4
