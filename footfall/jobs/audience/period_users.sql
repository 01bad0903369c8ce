-- uses: local_hits
WITH counted AS (
    SELECT id,
        count(DISTINCT user_id) FILTER (date BETWEEN current_month_start AND current_month_end)
            AS cm,
        count(DISTINCT user_id) FILTER (date BETWEEN last_month_start AND last_month_end) AS lm,
        count(DISTINCT user_id) FILTER (date BETWEEN last_year_start AND last_year_end) AS ly,
        count(DISTINCT user_id) FILTER (date = report_date) AS cd
    FROM report_periods
    JOIN (SELECT DISTINCT view_name, user_id, date FROM local_hits) ON view_name = app_type
    WHERE report_date <= DATE '2021-04-08'
    GROUP BY id
)
SELECT id, app_type, report_date,
    coalesce(nullif(cm, 0), cm_users) AS cm_users, coalesce(nullif(lm, 0), lm_users) AS lm_users,
    coalesce(nullif(ly, 0), ly_users) AS ly_users, coalesce(nullif(cd, 0), cd_users) AS cd_users
FROM report_periods LEFT JOIN counted USING (id)
