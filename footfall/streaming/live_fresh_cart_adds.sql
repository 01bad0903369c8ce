-- uses: expand_cart_payloads, fresh_catalog
SELECT date_trunc('hour', ts) AS hour_start, supply_cat, count(DISTINCT hit_id) AS adds,
    count(DISTINCT cart_id) AS carts
FROM expand_cart_payloads
JOIN (SELECT hit_id, ts FROM hits) USING (hit_id)
JOIN (SELECT id AS product_id, unnest(variant_ids) AS variant_id FROM products) USING (variant_id)
JOIN fresh_catalog USING (product_id)
GROUP BY ALL
