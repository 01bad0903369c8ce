SELECT user_id, count(*) AS cnt
FROM shop_orders
WHERE created_at < TIMESTAMP '2021-04-10' AND status NOT IN ('canceled', 'canceled_system')
GROUP BY user_id
