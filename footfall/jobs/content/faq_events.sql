-- uses: session_hits
SELECT date, view_name, coalesce(event_action, '(not set)') AS event_action,
    coalesce(event_label, '(not set)') AS event_label,
    count(*) AS total_events, count(DISTINCT session_id) AS unique_events
FROM session_hits
WHERE hit_type = 'event' AND event_category = 'FAQ' AND date <= DATE '2021-04-08'
GROUP BY 1, 2, 3, 4
