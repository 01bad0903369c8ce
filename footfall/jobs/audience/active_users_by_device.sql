-- uses: session_hits, jalali_calendar
WITH visits AS (
    SELECT DISTINCT date, view_name, coalesce(device, '(not set)') AS device, user_id, session_id
    FROM session_hits
), days AS (
    SELECT DISTINCT date, view_name, device, month_start, jalali_month_start
    FROM visits JOIN jalali_calendar USING (date)
    WHERE date <= DATE '2021-04-08'
)
SELECT d.date, d.view_name, d.device,
    count(DISTINCT session_id) FILTER (v.date = d.date) AS sessions,
    count(DISTINCT user_id) FILTER (v.date = d.date) AS daily_users,
    count(DISTINCT user_id) FILTER (v.date >= month_start) AS mtd_users,
    count(DISTINCT user_id) FILTER (v.date >= jalali_month_start) AS jalali_mtd_users,
    count(DISTINCT user_id) FILTER (v.date >= d.date - 29) AS users_30d
FROM days d
JOIN visits v ON v.view_name = d.view_name AND v.device = d.device
    AND v.date BETWEEN d.date - 31 AND d.date
GROUP BY ALL
