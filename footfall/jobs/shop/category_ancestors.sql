WITH RECURSIVE links AS (
    SELECT DISTINCT category_id, parent_id FROM category_tree WHERE main = 1
), walks(category_id, ancestor_id, passed) AS (
    SELECT DISTINCT category_id, category_id, [category_id] FROM links
    UNION ALL
    SELECT walks.category_id, parent_id, list_append(passed, parent_id)
    FROM walks JOIN links ON links.category_id = ancestor_id
    WHERE parent_id IS NOT NULL AND NOT list_contains(passed, parent_id)
)
SELECT category_id, ancestor_id, CAST(min(len(passed)) - 1 AS INTEGER) AS distance,
    ancestor_id IN (SELECT category_id FROM links WHERE parent_id IS NULL) AS is_root
FROM walks
WHERE category_id != ancestor_id
GROUP BY category_id, ancestor_id
