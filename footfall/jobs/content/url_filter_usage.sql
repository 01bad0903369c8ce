-- uses: path_views
WITH tokens AS (
    SELECT *, split_part(page_path, '?', 1) AS url,
        unnest(string_split(split_part(page_path, '?', 2), '&')) AS token
    FROM path_views
    WHERE contains(page_path, '?') AND date <= DATE '2021-04-09'
), params AS (
    SELECT *, split_part(token, '=', 1) AS name,
        if(contains(token, '='), substr(token, strpos(token, '=') + 1), NULL) AS value
    FROM tokens
)
SELECT date, view_name, page_type, left(url, 45) AS source_url, left(name, 15) AS filter_name,
    left(value, 95) AS filter_value, page_views, unique_page_views
FROM params
JOIN (VALUES
    ('/search/', 'search'), ('/promotion-page/', 'promotion'), ('/product-list/', 'product-list'),
    ('/brand/', 'brand'), ('/landing-page/', 'landing-page'),
    ('/incredible-offers', 'incredible offer'), ('/seller/', 'seller')
) AS rules(pattern, page_type) ON contains(page_path, pattern)
WHERE name != 'q' AND value IS DISTINCT FROM ''
    AND (page_type != 'search' OR contains(url, 'search'))
