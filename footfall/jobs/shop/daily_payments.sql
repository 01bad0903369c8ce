SELECT DISTINCT CAST(p.created_at AS DATE) AS date, p.user_id, order_id, p.status AS payment_stat,
    source AS platform, CAST(warehouse_id AS BIGINT) AS warehouse_id
FROM payments p, shop_orders, unnest([29, 36]) AS groceries(warehouse_id)
WHERE id = order_id AND list_contains(warehouse_ids, groceries.warehouse_id)
