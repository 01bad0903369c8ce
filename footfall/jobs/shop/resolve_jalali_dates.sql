-- uses: jalali_days
WITH typed AS (
    SELECT id, delivery_jalali, regexp_extract(
        translate(delivery_jalali, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789'),
        '^(\d{4})\D(\d{1,2})\D(\d{1,2})$', ['y', 'm', 'd']) AS parts
    FROM shop_orders
)
SELECT id AS order_id, delivery_jalali, date AS delivery_date
FROM typed
LEFT JOIN jalali_days ON jalali_year = TRY_CAST(parts.y AS INTEGER)
    AND jalali_month = TRY_CAST(parts.m AS INTEGER) AND jalali_day = TRY_CAST(parts.d AS INTEGER)
