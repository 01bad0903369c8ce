-- uses: session_hits, classify_pages
WITH steps AS (
    SELECT view_name, session_id, hit_no, coalesce(min(page_type), 'other') AS page_type
    FROM session_hits LEFT JOIN classify_pages USING (page_path)
    WHERE hit_type = 'pageview'
    GROUP BY 1, 2, 3
), pairs AS (
    SELECT view_name, page_type AS from_type,
        lead(page_type, 1, '(exit)') OVER (PARTITION BY session_id ORDER BY hit_no) AS to_type
    FROM steps
    UNION ALL
    SELECT view_name, '(entrance)', arg_min(page_type, hit_no) FROM steps
    GROUP BY view_name, session_id
)
SELECT view_name, from_type, to_type, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY view_name, from_type) AS share
FROM pairs
GROUP BY 1, 2, 3
