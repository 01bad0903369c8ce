-- uses: typed_paths
SELECT * FROM typed_paths WHERE page_path IN (SELECT page_path FROM hits)
