-- Every page view with what followed it in its session.
-- uses: session_hits
SELECT *, lead(search_term) OVER visit AS next_term, lead(hit_id) OVER visit IS NULL AS is_exit
FROM session_hits
WHERE hit_type = 'pageview'
WINDOW visit AS (PARTITION BY session_id ORDER BY hit_no)
