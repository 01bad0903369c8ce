-- uses: session_hits, white_space
WITH banners AS (
    SELECT date, view_name, nullif(promo_id, '(not set)') AS id,
        nullif(promo_creative, '(not set)') AS creative, nullif(promo_name, '(not set)') AS name,
        coalesce(promo_position, '(not set)') AS place,
        count(DISTINCT session_id) FILTER (list_contains(goal_ids, 18)) AS new_customers,
        count(*) FILTER (hit_type = 'promo_view') AS impressions,
        count(*) FILTER (hit_type = 'promo_click') AS clicks,
        count(DISTINCT transaction_id) FILTER (hit_type = 'purchase') AS orders,
        CAST(coalesce(sum(revenue) FILTER (hit_type = 'purchase'), 0) AS DECIMAL(18, 2)) AS gmv
    FROM session_hits
    WHERE coalesce(promo_id, promo_creative, promo_name, promo_position) IS NOT NULL
    GROUP BY ALL
)
SELECT date, view_name, id AS promo_id, creative AS promo_creative,
    left(trim(name, blanks), 190) AS promo_name, left(trim(place, blanks), 190) AS promo_position,
    new_customers, impressions, clicks, orders,
    round(100 * clicks / nullif(impressions, 0), 10) AS ctr, gmv
FROM banners, white_space
WHERE NOT contains(place, '"') AND (new_customers + impressions + clicks + orders > 0 OR gmv != 0)
