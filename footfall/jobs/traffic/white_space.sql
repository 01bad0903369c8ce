-- The characters that Unicode counts as white space.
SELECT string_agg(chr(CAST(code AS INTEGER)), '') AS blanks
FROM range(1, 12289) AS codes(code)
WHERE code BETWEEN 9 AND 13 OR code = 133 OR regexp_matches(chr(CAST(code AS INTEGER)), '\pZ')
