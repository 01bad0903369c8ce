-- uses: first_reports
WITH fetches AS (
    SELECT report_name, view_name, report_date, fetched_at, count(*) AS pages,
        count(*) - count(report) AS unreadable_pages,
        CAST(coalesce(sum(json_array_length(report, '$.data.rows')), 0) AS BIGINT) AS report_rows,
        unreadable_pages = 0 AND list(page_no ORDER BY page_no) = range(count(*))
            AND last(report ->> 'nextPageToken' ORDER BY page_no) IS NULL AS is_complete
    FROM first_reports
    GROUP BY 1, 2, 3, 4
)
SELECT *, fetched_at IS NOT DISTINCT FROM max(fetched_at) FILTER (is_complete AND report_rows > 0)
    OVER (PARTITION BY report_name, view_name, report_date) AS is_current
FROM fetches
