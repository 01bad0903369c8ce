SELECT CAST(created_at AS DATE) AS date, user_id, id AS cart_id, status AS cart_stat,
    source AS platform, shipment.warehouse_id, shipment.active
FROM (SELECT *, unnest(shipments) AS shipment FROM carts)
WHERE shipment.warehouse_id IN (29, 36) AND CAST(shipment.created_at AS DATE) = date
