-- uses: session_entry
SELECT view_name, user_id, start_ts, end_ts, date, hits, page_views, revenue FROM session_entry
