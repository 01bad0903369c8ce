-- The page types and keys of every path in the hits or in a landed report.
-- uses: flatten_reports
WITH paths AS (
    SELECT page_path, replace(page_path, '?', '/') AS flat
    FROM (
        SELECT page_path FROM hits
        UNION SELECT text_value FROM flatten_reports WHERE field_name = 'ga:pagepath'
    )
), matched AS (
    SELECT page_path, flat, page_rule, trim(page_rule, '/') AS bare,
        regexp_extract(flat, page_rule || '([^/]*)', 1) AS segment,
        if(contains(page_path, 'fresh=1'), 'fresh-', '') AS fresh
    FROM paths, unnest([
        '/search/', '/promotion-page/', '/product-list/', '/cart/', '/brand/', '/dkp-',
        '/landing-page/', '/landings/', '/main/', '/incredible-offers', '/profile/', '/checkout',
        '/cash-on-delivery'
    ]) AS rules(page_rule)
    WHERE contains(page_path, page_rule) AND NOT regexp_matches(flat, '/users/(login|register)/')
), typed AS (
    SELECT *, CASE bare
        WHEN 'promotion-page' THEN fresh || 'promotion'
        WHEN 'product-list' THEN fresh || bare
        WHEN 'dkp-' THEN 'product'
        WHEN 'incredible-offers' THEN 'incredible offer'
        WHEN 'checkout' THEN 'thankyou page'
        WHEN 'cash-on-delivery' THEN 'thankyou page'
        ELSE bare END AS page_type
    FROM matched
)
SELECT page_path, page_rule, page_type, CASE
    WHEN bare = 'search' AND starts_with(segment, 'category-') THEN segment
    WHEN bare = 'dkp-' AND starts_with(flat, '/compare/dkp-') THEN 'compare'
    WHEN bare = 'dkp-' THEN regexp_extract(flat, 'dkp-([0-9]*)', 1)
    WHEN bare IN ('promotion-page', 'product-list', 'brand', 'landings', 'main') THEN segment
    ELSE page_type END AS page_key
FROM typed
UNION ALL
SELECT page_path, 'home-page', 'home-page', if(page_path = '/', '/', 'dk-logo')
FROM paths
WHERE page_path IN ('/', '/?ref=nav_logo')
