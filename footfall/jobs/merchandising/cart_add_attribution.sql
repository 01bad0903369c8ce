-- uses: local_hits, classify_referrers
WITH adds AS (
    SELECT date, view_name, min(hit_id) AS hit_id, count(*) AS hits
    FROM local_hits
    WHERE date <= DATE '2021-04-08'
    GROUP BY date, view_name, payload
)
SELECT date, view_name, if(is_sign_in, NULL, url_type) AS page_type,
    if(is_sign_in, NULL, left(url_key, 145)) AS page_key,
    referrer_type, left(referrer_key, 145) AS referrer, account_id, cart_id, variant_id, adds.hits
FROM adds
JOIN expand_cart_payloads cart USING (hit_id)
JOIN cart_url_matches ON url = page_url
JOIN classify_referrers r ON r.referrer_url IS NOT DISTINCT FROM cart.referrer_url
