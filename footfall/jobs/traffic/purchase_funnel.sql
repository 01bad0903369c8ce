-- uses: session_hits
WITH product AS (
    SELECT session_id, min(hit_no) AS step FROM session_hits
    WHERE hit_type = 'pageview' AND contains(page_path, '/dkp-') GROUP BY ALL
), added AS (
    SELECT session_id, min(hit_no) AS step FROM session_hits JOIN product USING (session_id)
    WHERE hit_type = 'add_to_cart' AND hit_no > step GROUP BY ALL
), cart AS (
    SELECT session_id, min(hit_no) AS step FROM session_hits JOIN added USING (session_id)
    WHERE hit_type = 'pageview' AND contains(page_path, '/cart/') AND hit_no > step GROUP BY ALL
), bought AS (
    SELECT session_id, min(hit_no) AS step FROM session_hits JOIN cart USING (session_id)
    WHERE hit_type = 'purchase' AND hit_no > step GROUP BY ALL
)
SELECT date, view_name, count(*) AS sessions, count(product.step) AS viewed_product,
    count(added.step) AS added_to_cart, count(cart.step) AS viewed_cart,
    count(bought.step) AS purchased
FROM session_hits
LEFT JOIN product USING (session_id) LEFT JOIN added USING (session_id)
LEFT JOIN cart USING (session_id) LEFT JOIN bought USING (session_id)
WHERE hit_no = 1
GROUP BY ALL
