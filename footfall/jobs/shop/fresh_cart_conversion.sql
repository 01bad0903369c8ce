-- uses: fresh_carts, same_day_cart_shipments, daily_payments
WITH followed AS (
    SELECT *, cart_id IN (SELECT cart_id FROM same_day_cart_shipments) AS ships, EXISTS (
        SELECT 1 FROM daily_payments p
        WHERE p.date = c.date AND p.user_id = c.user_id AND payment_stat = 'paid'
    ) AS pays
    FROM fresh_carts c
)
SELECT date, city_id, count(DISTINCT cart_id) AS carts, count(DISTINCT user_id) AS cart_users,
    count(DISTINCT user_id) FILTER (ships) AS shipment_users,
    count(DISTINCT user_id) FILTER (ships AND pays) AS paying_users,
    paying_users / cart_users AS conversion
FROM followed
GROUP BY date, city_id
