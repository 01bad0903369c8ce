-- uses: current_report_rows
SELECT report_name, view_name, date,
    texts['ga:pagepath'] AS page_path, texts['ga:source'] AS source,
    texts['ga:productListName'] AS list_name, counts['ga:pageviews'] AS page_views,
    counts['ga:sessions'] AS sessions, counts['ga:searchResultViews'] AS search_result_views,
    counts['ga:uniquePurchases'] AS unique_purchases,
    numbers['ga:productRevenuePerPurchase'] AS revenue_per_purchase
FROM current_report_rows
