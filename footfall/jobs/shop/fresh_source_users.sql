-- uses: session_entry, classify_pages, fresh_catalog, root_categories
WITH first_visits AS (
    SELECT * FROM session_entry WHERE page_views > 0
    QUALIFY row_number() OVER (PARTITION BY view_name, user_id ORDER BY start_ts) = 1
), typed AS (
    SELECT date, view_name, page_type, left(page_key, 195) AS code,
        left(coalesce(source, '(not set)'), 195) AS source, coalesce(medium, '(not set)') AS medium,
        count(*) AS new_users
    FROM first_visits JOIN classify_pages ON page_path = landing_path
    WHERE date <= DATE '2021-04-08'
    GROUP BY 1, 2, 3, 4, 5, 6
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
