-- uses: local_hits, jalali_days
SELECT *, concat_ws('-', jalali_year, jalali_month, jalali_day) AS jalali_label,
    CAST(date_trunc('month', date) AS DATE) AS month_start,
    date - (jalali_day - 1) AS jalali_month_start
FROM jalali_days
WHERE date BETWEEN (SELECT min(date) FROM local_hits) AND (SELECT max(date) FROM local_hits)
