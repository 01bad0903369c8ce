-- Every hit once, with its local day.
SELECT DISTINCT *, CAST(ts AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Tehran' AS DATE) AS date
FROM hits
