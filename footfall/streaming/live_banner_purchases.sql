-- uses: local_hits
SELECT sale.hit_id AS purchase_hit_id, sale.view_name, sale.user_id, sale.transaction_id,
    sale.revenue, click.hit_id AS click_hit_id, click.ts AS click_ts, click.promo_id
FROM local_hits sale
JOIN local_hits click ON click.view_name = sale.view_name AND click.user_id = sale.user_id
    AND click.ts BETWEEN sale.ts - INTERVAL 30 MINUTE AND sale.ts
WHERE sale.hit_type = 'purchase' AND click.hit_type = 'promo_click'
QUALIFY row_number() OVER (PARTITION BY sale.hit_id ORDER BY click.ts DESC, click.hit_id DESC) = 1
