-- uses: local_hits, white_space
WITH lists AS (
    SELECT date, view_name, list_name, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS sales,
        count(DISTINCT transaction_id || '/' || product_id) AS unique_purchases
    FROM local_hits
    WHERE hit_type = 'purchase' AND starts_with(list_name, 'trend')
    GROUP BY ALL
)
SELECT date, view_name, left(trim(list_name, blanks), 190) AS list_name,
    sales / unique_purchases AS revenue_per_purchase, unique_purchases
FROM lists, white_space
WHERE unique_purchases > 0
