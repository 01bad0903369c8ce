-- uses: local_hits
SELECT hit_id, date, ts, view_name, user_id, hit_type, page_path, revenue,
    CAST(CAST(received_at AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Tehran' AS DATE) - date AS INTEGER)
        AS days_late
FROM local_hits
