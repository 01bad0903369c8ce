-- uses: validate_report_fetches
WITH owed AS (
    SELECT report_name, view_name, CAST(
        unnest(generate_series(min(report_date), DATE '2021-04-09', INTERVAL 1 DAY)) AS DATE
    ) AS report_date
    FROM report_pages
    GROUP BY 1, 2
)
SELECT report_name, view_name, report_date,
    CASE
        WHEN count(fetched_at) = 0 THEN 'missing'
        WHEN NOT bool_or(is_complete) THEN 'incomplete'
        WHEN NOT bool_or(is_current) THEN 'empty'
        WHEN NOT arg_max(is_complete, fetched_at) THEN 'outdated'
    END AS reason,
    count(fetched_at) AS attempts, max(fetched_at) AS last_attempt_at,
    max(fetched_at) FILTER (is_current) AS in_use_at
FROM owed LEFT JOIN validate_report_fetches USING (report_name, view_name, report_date)
GROUP BY 1, 2, 3
HAVING reason IS NOT NULL
