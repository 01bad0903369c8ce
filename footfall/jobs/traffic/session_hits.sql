-- Every hit with its session and its position in it.
-- uses: local_hits
WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER visit + INTERVAL 30 MINUTE, true) AS opens
    FROM local_hits
    WINDOW visit AS (PARTITION BY view_name, user_id, date ORDER BY ts, hit_id)
), numbered AS (
    SELECT *, count_if(opens) OVER visit AS session_no
    FROM marked
    WINDOW visit AS (PARTITION BY view_name, user_id, date ORDER BY ts, hit_id)
)
SELECT *, first_value(hit_id) OVER visit AS session_id, row_number() OVER visit AS hit_no
FROM numbered
WINDOW visit AS (PARTITION BY view_name, user_id, date, session_no ORDER BY ts, hit_id)
