-- uses: sourced_hits
SELECT date, view_name, medium,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (list_contains(goal_ids, 12)) AS goal12_completions,
    count(DISTINCT session_id) FILTER (list_contains(goal_ids, 18)) AS goal18_completions,
    count(DISTINCT transaction_id) FILTER (hit_type = 'purchase') AS transactions,
    CAST(coalesce(sum(revenue) FILTER (hit_type = 'purchase'), 0) AS DECIMAL(18, 2)) AS revenue,
    goal12_completions / sessions AS conversion_rate
FROM sourced_hits
GROUP BY date, view_name, medium
