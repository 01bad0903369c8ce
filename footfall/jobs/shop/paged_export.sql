-- uses: prior_order_counts
SELECT *, row_number() OVER (ORDER BY cnt DESC, user_id NULLS LAST) - 1 AS row_no,
    row_no // 500 AS page_no
FROM prior_order_counts
