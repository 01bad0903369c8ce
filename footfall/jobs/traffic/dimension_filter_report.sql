-- uses: local_hits
WITH tested AS (
    SELECT date, view_name, user_id, unnest([
        if(page_path = '/', 'exact', NULL),
        if(contains(page_path, '?sort='), 'partial', NULL),
        if(starts_with(page_path, '/search/'), 'begins_with', NULL),
        if(regexp_matches(page_path, '/dkp-[0-9]+/'), 'regexp', NULL),
        if(NOT regexp_matches(page_path, '/users/(login|register)/'), 'exclude', NULL)
    ]) AS filter_name
    FROM local_hits
    WHERE hit_type = 'pageview'
)
SELECT filter_name, date, view_name, count(*) AS page_views, count(DISTINCT user_id) AS users
FROM tested
WHERE filter_name IS NOT NULL
GROUP BY ALL
