-- uses: local_hits
SELECT month,
    ['view_device', 'view', 'device', 'total'][grouping(view_name, device) + 1] AS level,
    view_name, device, count(*) AS hits, count(DISTINCT user_id) AS users,
    count(DISTINCT (user_id, date)) AS user_days, user_days / users AS days_per_user
FROM (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, date, view_name, user_id,
        coalesce(device, '(not set)') AS device
    FROM local_hits
)
GROUP BY month, CUBE (view_name, device)
