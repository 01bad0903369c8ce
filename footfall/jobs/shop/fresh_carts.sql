WITH groceries AS (
    SELECT unnest(variant_ids) AS variant_id, supplier.title_en
    FROM products, categories category, category_tree supplied, categories supplier
    WHERE category.id = products.category_id
        AND category.id IN (SELECT category_id FROM category_tree)
        AND supplied.category_id = category.supply_category_id
        AND supplier.id = supplied.root_id AND supplier.title_en IN ('HC', 'BC', 'PC', 'DF', 'FF')
)
SELECT DISTINCT CAST(created_at AS DATE) AS date, id AS cart_id, user_id, status AS cart_stat,
    source AS platform, city_id, title_en
FROM (SELECT *, unnest(variant_ids) AS variant_id FROM carts)
JOIN groceries USING (variant_id)
JOIN user_addresses USING (user_id)
WHERE city_id IN (1698, 1623)
