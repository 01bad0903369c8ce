-- uses: session_entry
WITH pairs AS (
    SELECT touch.view_name, coalesce(touch.source, '(not set)') AS source,
        coalesce(touch.medium, '(not set)') AS medium, sale.revenue,
        touch.start_ts = min(touch.start_ts) OVER (PARTITION BY sale.session_id) AS is_first,
        touch.session_id = sale.session_id AS is_last,
        count(*) OVER (PARTITION BY sale.session_id) AS shares
    FROM session_entry sale
    JOIN session_entry touch ON touch.view_name = sale.view_name AND touch.user_id = sale.user_id
        AND touch.start_ts BETWEEN sale.start_ts - INTERVAL 720 HOUR AND sale.start_ts
    WHERE sale.session_id IN (SELECT session_id FROM session_hits WHERE hit_type = 'purchase')
)
SELECT view_name, source, medium, count(*) AS touches,
    CAST(sum(if(is_first, revenue, 0)) AS DECIMAL(18, 2)) AS first_touch_revenue,
    CAST(sum(if(is_last, revenue, 0)) AS DECIMAL(18, 2)) AS last_touch_revenue,
    sum(CAST(revenue AS DOUBLE) / shares) AS linear_revenue
FROM pairs
GROUP BY ALL
