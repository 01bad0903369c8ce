WITH parsed AS (
    SELECT DISTINCT hit_id, TRY_CAST(payload AS JSON) AS cart FROM hits
)
SELECT hit_id, cart ->> 'page-path' AS page_url, cart ->> 'referrer-path' AS referrer_url,
    nullif(TRY_CAST(regexp_extract(cart ->> 'user-id', '^\d+$') AS BIGINT), 0) AS account_id,
    nullif(TRY_CAST(regexp_extract(cart ->> 'cart-id', '^\d+$') AS BIGINT), 0) AS cart_id,
    nullif(TRY_CAST(regexp_extract(cart ->> 'variant-id', '^\d+$') AS BIGINT), 0) AS variant_id
FROM parsed
WHERE json_type(cart) = 'OBJECT'
