-- Every URL of a cart payload with each of the shop's own rules that it matches.
-- uses: expand_cart_payloads
WITH urls AS (
    SELECT url, replace(url, '?', '/') AS flat
    FROM (
        SELECT page_url AS url FROM expand_cart_payloads
        UNION SELECT referrer_url FROM expand_cart_payloads
    )
), matched AS (
    SELECT *, trim(pattern, '/') AS bare, regexp_extract(flat, pattern || '([^/]*)', 1) AS segment,
        if(contains(url, 'fresh=1'), 'fresh-', '') AS fresh
    FROM urls, unnest([
        '/search/', '/promotion-page/', '/product-list/', '/cart/', '/brand/', '/dkp-',
        '/landing-page/', '/landings/', '/main/', '/profile/', 'ads.example/'
    ]) WITH ORDINALITY AS rules(pattern, precedence)
    WHERE contains(url, pattern)
)
SELECT url, precedence, regexp_matches(flat, '/users/(login|register)/') AS is_sign_in,
    CASE bare
        WHEN 'promotion-page' THEN fresh || 'promotion'
        WHEN 'product-list' THEN fresh || bare
        WHEN 'dkp-' THEN 'product'
        WHEN 'ads.example' THEN 'adro'
        ELSE bare END AS url_type,
    CASE
        WHEN bare IN ('cart', 'landing-page') THEN bare
        WHEN bare = 'search' AND NOT starts_with(segment, 'category-') THEN bare
        WHEN bare = 'dkp-' AND starts_with(flat, '/compare/dkp-') THEN 'compare'
        WHEN bare = 'dkp-' THEN regexp_extract(flat, 'dkp-([0-9]*)', 1)
        WHEN bare = 'ads.example' THEN if(
            strpos(flat, 'ads.example/click/') = strpos(flat, pattern),
            regexp_extract(flat, 'ads\.example/click/([^/]*)', 1), NULL)
        ELSE segment END AS url_key
FROM matched
UNION ALL
SELECT url, 12, false, if(contains(url, 'mobile'), 'mobile-homepage', 'homepage'), '/'
FROM urls
WHERE regexp_full_match(url, 'https://(www|mobile)\.shop\.example/(\?ref=nav_logo)?')
