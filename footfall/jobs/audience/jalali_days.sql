-- Every day of the Jalali years 1300 to 1499 with its Gregorian date.
WITH years AS (
    SELECT y, DATE '2021-03-21' + CAST(365 * (y - 1400) + (8 * y + 21) // 33 - 340 AS INTEGER)
        AS new_year
    FROM range(1300, 1501) AS numbers(y)
), days AS (
    SELECT y, m, d,
        new_year + CAST(row_number() OVER (PARTITION BY y ORDER BY m, d) - 1 AS INTEGER) AS date
    FROM years, range(1, 13) AS months(m), range(1, 32) AS month_days(d)
    WHERE m <= 6 OR d <= 30
)
SELECT date, CAST(days.y AS INTEGER) AS jalali_year, CAST(m AS INTEGER) AS jalali_month,
    CAST(d AS INTEGER) AS jalali_day
FROM days JOIN years next_year ON next_year.y = days.y + 1
WHERE date < next_year.new_year
