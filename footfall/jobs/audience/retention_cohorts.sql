-- uses: local_hits
WITH weeks AS (
    SELECT DISTINCT view_name, user_id, date - CAST((dayofweek(date) + 1) % 7 AS INTEGER) AS week
    FROM local_hits
), members AS (
    SELECT view_name, user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL
), cohorts AS (
    SELECT view_name, cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL
)
SELECT view_name, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (view_name, user_id) JOIN cohorts USING (view_name, cohort_week)
GROUP BY 1, 2, 3, 4
