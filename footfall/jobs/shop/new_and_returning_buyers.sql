-- uses: daily_payments
WITH payers AS (
    SELECT *, EXISTS (
        SELECT 1 FROM shop_orders o
        WHERE o.user_id = p.user_id AND CAST(created_at AS DATE) < date
            AND status NOT IN ('canceled', 'canceled_system')
    ) AS is_returning
    FROM daily_payments p
    WHERE user_id IS NOT NULL
)
SELECT date, platform, warehouse_id, count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (NOT is_returning) AS new_buyers,
    count(DISTINCT user_id) FILTER (is_returning) AS returning_buyers
FROM payers
GROUP BY ALL
