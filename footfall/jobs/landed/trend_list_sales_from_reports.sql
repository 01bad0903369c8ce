-- uses: current_report_rows, white_space
SELECT date, view_name, left(trim(texts['ga:productListName'], blanks), 190) AS list_name,
    numbers['ga:productRevenuePerPurchase'] AS revenue_per_purchase,
    counts['ga:uniquePurchases'] AS unique_purchases
FROM current_report_rows, white_space
WHERE report_name = 'trend_lists' AND date IS NOT NULL
