-- uses: local_hits
WITH tracked AS (
    SELECT transaction_id, arg_min(date, ts) AS tracked_date, count(*) AS purchase_hits,
        count(DISTINCT product_id) AS tracked_products,
        CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS tracked_revenue
    FROM local_hits
    WHERE hit_type = 'purchase' AND transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(transaction_id, id) AS order_id,
    CASE WHEN id IS NULL THEN 'tracked_only' WHEN transaction_id IS NULL THEN 'booked_only'
        ELSE 'both' END AS match_kind,
    tracked_date, purchase_hits, tracked_products, tracked_revenue,
    CAST(created_at AS DATE) AS booked_date, status
FROM tracked FULL JOIN shop_orders ON id = transaction_id
