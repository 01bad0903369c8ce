-- uses: first_pageviews
SELECT date, view_name, count(DISTINCT user_id) AS users,
    count(*) FILTER (hit_id IN (SELECT hit_id FROM first_pageviews)) AS new_users,
    count(DISTINCT user_id) - count(*) FILTER (hit_id IN (SELECT hit_id FROM first_pageviews))
        AS returning_users
FROM local_hits
WHERE hit_type = 'pageview'
GROUP BY date, view_name
