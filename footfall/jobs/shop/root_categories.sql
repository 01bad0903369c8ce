SELECT code, id AS cat_id
FROM category_tree, categories
WHERE id = category_id AND main = 1 AND parent_id IS NULL
