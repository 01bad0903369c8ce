-- uses: cart_url_matches
WITH referrers AS (
    SELECT DISTINCT referrer_url,
        nullif(regexp_extract(referrer_url, '^https://www\.(google|bing)\.', 1), '') AS engine
    FROM expand_cart_payloads
), winners AS (
    SELECT * FROM cart_url_matches WHERE NOT is_sign_in
    QUALIFY precedence = min(precedence) OVER (PARTITION BY url)
)
SELECT referrer_url,
    coalesce(replace(url_type, 'mobile-', ''), if(engine IS NULL, 'other', 'outsource'))
        AS referrer_type,
    coalesce(url_key, url, engine) AS referrer_key
FROM referrers LEFT JOIN winners ON url = referrer_url
