SELECT products.id AS product_id, category.code, category.id AS cat_id, placed.parent_id,
    placed.root_id, supplier.title_en AS supply_cat
FROM products, categories category, category_tree placed,
    category_tree supplied, categories supplier
WHERE category.id = products.category_id
    AND placed.category_id = category.id AND placed.main = 1
    AND supplied.category_id = category.supply_category_id
    AND supplier.id = supplied.root_id AND supplier.title_en IN ('HC', 'BC', 'PC', 'DF', 'FF')
