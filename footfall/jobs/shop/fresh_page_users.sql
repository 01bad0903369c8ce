-- uses: path_views, classify_pages, fresh_catalog, root_categories
WITH typed AS (
    SELECT date, view_name, page_type, left(page_key, 195) AS code,
        CAST(sum(page_views) AS BIGINT) AS page_views,
        CAST(sum(unique_page_views) AS BIGINT) AS unique_page_views,
        CAST(sum(new_users) AS BIGINT) AS new_users
    FROM path_views JOIN classify_pages USING (page_path)
    WHERE date <= DATE '2021-04-08'
    GROUP BY 1, 2, 3, 4
), catalogued AS (
    SELECT t.* REPLACE (CAST(product_id AS VARCHAR) AS code), cat_id, parent_id, root_id, supply_cat
    FROM typed t JOIN fresh_catalog ON TRY_CAST(t.code AS BIGINT) = product_id
    WHERE page_type = 'product'
    UNION
    SELECT t.*, cat_id, parent_id, root_id, supply_cat
    FROM typed t JOIN fresh_catalog c ON t.code = 'category-' || c.code
    WHERE page_type = 'search'
)
SELECT * EXCLUDE (supply_cat) FROM catalogued
UNION ALL BY NAME
SELECT * FROM typed WHERE page_type IN ('fresh-promotion', 'fresh-product-list')
UNION ALL BY NAME
SELECT * FROM typed JOIN root_categories USING (code)
WHERE page_type = 'main' AND code = 'food-beverage'
