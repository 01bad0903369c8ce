-- uses: expand_cart_payloads
WITH totals AS (
    SELECT root_id, product_id, count(DISTINCT hit_id) AS adds, count(DISTINCT cart_id) AS carts
    FROM expand_cart_payloads
    JOIN (SELECT id AS product_id, category_id, unnest(variant_ids) AS variant_id FROM products)
        USING (variant_id)
    JOIN category_tree USING (category_id)
    WHERE main = 1
    GROUP BY ALL
)
SELECT root_id, CAST(row_number() OVER ranking AS INTEGER) AS rank, product_id, adds, carts
FROM totals
WINDOW ranking AS (PARTITION BY root_id ORDER BY adds DESC, product_id)
QUALIFY rank <= 10
