-- uses: local_hits
SELECT user_id, view_name, date, CAST(floor(epoch(ts) / 1800) AS BIGINT) AS slot,
    min(ts) AS first_ts, max(ts) AS last_ts,
    first(page_path ORDER BY ts, hit_id) FILTER (hit_type = 'pageview' AND page_path IS NOT NULL)
        AS landing_path,
    first(source ORDER BY ts, hit_id) FILTER (source IS NOT NULL) AS source,
    first(medium ORDER BY ts, hit_id) FILTER (source IS NOT NULL) AS medium
FROM local_hits
GROUP BY ALL
