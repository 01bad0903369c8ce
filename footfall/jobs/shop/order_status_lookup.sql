SELECT id AS order_id, user_id, status, source AS platform
FROM shop_orders
WHERE id IN (SELECT payments.order_id FROM payments)
