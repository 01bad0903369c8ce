-- uses: session_hits
SELECT hit_id, view_name, user_id, date, session_id, hit_no FROM session_hits
