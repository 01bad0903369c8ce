-- uses: sourced_hits
SELECT date, view_name, medium,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) FILTER (list_contains(goal_ids, 3)) AS goal3_completions,
    count(DISTINCT session_id) FILTER (hit_type = 'pageview' AND contains(page_path, '/cart/'))
        AS cart_goal_completions,
    count(DISTINCT product_id) FILTER (hit_type = 'add_to_cart') AS carted_products,
    max(revenue) FILTER (hit_type = 'purchase') AS largest_sale,
    cart_goal_completions / sessions AS cart_goal_rate
FROM sourced_hits
GROUP BY date, view_name, medium
