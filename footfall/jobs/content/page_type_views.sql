-- uses: path_views, classify_pages
SELECT date, view_name, page_type, left(page_key, 195) AS page_key,
    CAST(sum(page_views) AS BIGINT) AS page_views,
    CAST(sum(unique_page_views) AS BIGINT) AS unique_page_views
FROM path_views JOIN classify_pages USING (page_path)
GROUP BY 1, 2, 3, 4
