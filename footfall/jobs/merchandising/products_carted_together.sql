WITH items AS (
    SELECT DISTINCT cart_id, product_id
    FROM (SELECT id AS cart_id, unnest(variant_ids) AS variant_id FROM carts)
    JOIN (SELECT id AS product_id, unnest(variant_ids) AS variant_id FROM products)
        USING (variant_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts_both,
    a.holding AS carts_a, b.holding AS carts_b,
    count(*) * (SELECT count(DISTINCT cart_id) FROM items) / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
