-- uses: pageview_steps, white_space
WITH terms AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, view_name,
        lower(trim(search_term, blanks)) AS term, count(*) AS searches,
        count(DISTINCT session_id) AS sessions, count(*) FILTER (is_exit) AS exits
    FROM pageview_steps, white_space
    WHERE term != ''
    GROUP BY 1, 2, 3
)
SELECT month, view_name, CAST(row_number() OVER ranking AS INTEGER) AS rank,
    term, searches, sessions, exits
FROM terms
WINDOW ranking AS (PARTITION BY month, view_name ORDER BY sessions DESC, searches DESC, term)
QUALIFY rank <= 20
