-- uses: sourced_hits
SELECT date, view_name, device,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (list_contains(goal_ids, 12)) AS goal12_completions,
    count(DISTINCT session_id) FILTER (hit_type = 'add_to_cart') AS cart_sessions,
    count(DISTINCT session_id) FILTER (hit_type = 'pageview' AND contains(page_path, '/checkout'))
        AS checkout_sessions,
    count(DISTINCT product_id) FILTER (hit_type = 'purchase') AS products_sold,
    goal12_completions / nullif(cart_sessions, 0) AS orders_per_cart_session
FROM sourced_hits
GROUP BY date, view_name, device
