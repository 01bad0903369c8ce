-- The first page view of each visitor.
-- uses: local_hits
SELECT * FROM local_hits
WHERE hit_type = 'pageview'
QUALIFY row_number() OVER (PARTITION BY view_name, user_id ORDER BY ts, hit_id) = 1
