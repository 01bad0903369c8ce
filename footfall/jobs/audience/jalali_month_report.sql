-- uses: session_hits, jalali_days
WITH months AS (
    SELECT jalali_year, jalali_month, view_name, count(DISTINCT date) AS active_days,
        count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
        count(DISTINCT transaction_id) FILTER (hit_type = 'purchase') AS transactions,
        CAST(coalesce(sum(revenue) FILTER (hit_type = 'purchase'), 0) AS DECIMAL(18, 2)) AS revenue
    FROM session_hits JOIN jalali_days USING (date)
    GROUP BY ALL
)
SELECT m.*, m.users / earlier.users AS users_ratio
FROM months m
LEFT JOIN months earlier ON earlier.view_name = m.view_name
    AND earlier.jalali_year * 12 + earlier.jalali_month = m.jalali_year * 12 + m.jalali_month - 1
