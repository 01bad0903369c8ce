-- Every report page with its first report, which is null if the page is unreadable.
SELECT *, TRY_CAST(body AS JSON) -> '$.reports[0]' AS report FROM report_pages
