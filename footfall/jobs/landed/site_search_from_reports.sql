-- uses: current_report_rows
SELECT date AS search_date, view_name, counts['ga:searchExits'] AS search_exits,
    counts['ga:searchUniques'] AS search_uniques,
    counts['ga:searchRefinements'] AS search_refinements,
    counts['ga:searchResultViews'] AS search_result_views
FROM current_report_rows
WHERE report_name = 'site_search' AND date IS NOT NULL
