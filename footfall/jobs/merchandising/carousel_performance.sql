-- uses: carousel_hits, white_space
SELECT date, view_name, left(trim(list_name, blanks), 190) AS carousel_name,
    count(*) FILTER (hit_type = 'list_click') AS clicks,
    count(*) FILTER (hit_type = 'add_to_cart') AS adds_to_cart,
    count(DISTINCT transaction_id || '/' || product_id) FILTER (hit_type = 'purchase')
        AS unique_purchases,
    CAST(coalesce(sum(revenue) FILTER (hit_type = 'purchase'), 0) AS DOUBLE)
        / nullif(unique_purchases, 0) AS revenue_per_purchase
FROM carousel_hits, white_space
WHERE date <= DATE '2021-04-07'
GROUP BY date, view_name, list_name, page_path, blanks
HAVING clicks + adds_to_cart + unique_purchases > 0
