-- The rows of the current downloads, with their values by header as text, number and count.
-- uses: flatten_reports, validate_report_fetches
WITH gathered AS (
    SELECT page_id, map(list(field_name), list(text_value)) AS texts,
        map(list(field_name), list(number_value)) AS numbers,
        map(list(field_name), list(TRY_CAST(if(number_value % 1 = 0, text_value, NULL) AS BIGINT)))
            AS counts
    FROM flatten_reports
    GROUP BY page_id, row_no
)
SELECT report_name, view_name, texts, numbers, counts,
    CAST(try_strptime(regexp_extract(texts['ga:date'], '^\d{8}$'), '%Y%m%d') AS DATE) AS date
FROM gathered
JOIN report_pages USING (page_id)
JOIN validate_report_fetches USING (report_name, view_name, report_date, fetched_at)
WHERE is_current
