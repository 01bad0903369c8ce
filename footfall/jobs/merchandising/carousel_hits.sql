-- The hits that name a carousel.
-- uses: local_hits
SELECT * REPLACE (coalesce(page_path, '(not set)') AS page_path)
FROM local_hits
WHERE regexp_matches(
    list_name, '^(BRAND|CMP|HOME|LANDING|PDP|PLP|PROFILE|SEARCH|INCREDIBLE|THANKYOU)')
